"""Queries that run each corpus operator on a full table with standard settings and compact output.

`source` is a folder with `documents`, `pages`, `labels` and `benchmark`, each as `<name>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import build_contamination_report
from tallyhouse.llm.html_text import main_text
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.pii import BASE_PII_TYPES, find_pii_spans
from tallyhouse.llm.quality import (
    MIN_SCORE,
    fit_quality_model,
    is_held_out,
    score_quality,
)
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.resampling import fit_log_ratios, rank_by_importance
from tallyhouse.llm.simhash import group_near_duplicates
from tallyhouse.llm.spelling import group_variants, extract_word_occurrences
from tallyhouse.llm.token_shards import read_token_shards, write_token_shards
from tallyhouse.llm.url_filter import build_rule_index, classify_url
from tallyhouse.llm.warc import read_warc, resolve_revisits, write_warc
from tallyhouse.operators.frames import materialize
from tallyhouse.session import new_temp_path

# Default crawl rules, as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
# End-of-document token ids for token shards and packed sequences.
SHARD_END_ID = 2
PACKING_END_ID = 0
# Shorter words are similar to too many unrelated words to be grouped reliably.
MIN_VARIANT_LENGTH = 5


def read_corpus_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Classify each page's URL using `URL_RULES`. URLs that match no rule are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    index = build_rule_index(rules)
    pages = read_corpus_table(spark, source, "pages")
    return pages.select("page_id", classify_url(index).alias("url")).select(
        "page_id", "url.*"
    )


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """List each document's PII spans as kind:start:end, with counts and a hash for base types."""

    def filter_spans(*type_names: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*type_names))

    def format_spans(spans: Column | str) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    base_types = [pii_type.name for pii_type in BASE_PII_TYPES]
    docs = read_corpus_table(spark, source, "documents")
    return docs.select("doc_id", find_pii_spans().alias("spans")).select(
        "doc_id",
        *[
            F.size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in base_types
        ],
        F.sha2(format_spans(filter_spans(*base_types)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def token_shard_index(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all documents as compressed token shards and read back a per-document index."""
    target = target or new_temp_path(spark, "tokens")
    write_token_shards(
        read_corpus_table(spark, source, "documents"), target, SHARD_END_ID
    )
    return (
        read_token_shards(spark, target)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each document contains 80% of a benchmark item's five-word shingles."""
    docs, benchmark = (
        read_corpus_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return build_contamination_report(docs, benchmark)


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = read_corpus_table(spark, source, "pages").select(
        "page_id", "url", main_text().alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicates by SimHash, with four-word shingles and Hamming distance up to 4."""
    groups = group_near_duplicates(read_corpus_table(spark, source, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a model trained without the labels of the 20% holdout set."""
    docs, labels = (
        read_corpus_table(spark, source, name) for name in ("documents", "labels")
    )
    score = score_quality(fit_quality_model(docs, labels.where(~is_held_out())))[
        "score"
    ]
    scores = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scores.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and summarize the result per document.

    `n_repeated_words` counts words in repeats of over 50 words, even those below the byte threshold.
    """
    return remove_repeats(
        read_corpus_table(spark, source, "documents"), min_words=51
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "aggregate(word_spans, 0L, (n, span) -> n + span.end - span.start) AS n_repeated_words",
        "n_removed + n_repeated_words > 0 AS has_repeats",
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and report the position of each piece."""
    docs = read_corpus_table(spark, source, "documents")
    return summarize_pieces(pack_documents(docs, PACKING_END_ID))


def summarize_pieces(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each packed piece's metadata and a checksum of its token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_columns,
    )


def archived_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive and read back a summary of each page's record.

    Size and SHA-1 are computed from the payload read back. A revisit record uses the payload of
    the original response, and `refers_to` is that response's page_id.
    """
    target = target or new_temp_path(spark, "warc")
    write_warc(read_corpus_table(spark, source, "pages"), target)
    records = read_warc(spark, target).selectExpr(
        "record_id",
        "refers_to",
        "record_type",
        "page_id",
        "struct(page_id, length(payload) AS n_bytes, sha1(payload) AS digest) AS response",
    )
    return resolve_revisits(materialize(records), "response").selectExpr(
        "page_id",
        "bigint(response.n_bytes) AS payload_bytes",
        "response.digest AS payload_digest",
        "record_type",
        "if(record_type = 'revisit', response.page_id, NULL) AS refers_to",
    )


def resampled_documents(spark: SparkSession, source: str) -> DataFrame:
    """Weight each document by its similarity to the benchmark and rank the sampled 25%."""
    docs, benchmark = (
        read_corpus_table(spark, source, name) for name in ("documents", "benchmark")
    )
    ranks = rank_by_importance(docs, fit_log_ratios(docs, benchmark))
    return ranks.select("key.doc_id", "n_features", "weight", "score", "rank")


def spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    """Map each word in the documents to more frequent spellings at edit distance 1."""
    words = extract_word_occurrences(
        read_corpus_table(spark, source, "documents"), MIN_VARIANT_LENGTH
    )
    return group_variants(words, MIN_VARIANT_LENGTH)
