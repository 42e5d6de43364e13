"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input directory containing
the `labels` and `benchmark` tables. Every stage except the last preserves its input columns,
regardless of their names. All stages treat null text as an empty string and a null doc_id as a
regular id, process very long texts without truncation, and return empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.frames import freeing_stored, write_table
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.pii import mask_pii
from tallyhouse.llm.quality import drop_low_quality, fit_quality_model, is_held_out
from tallyhouse.llm.queries import PACKING_END_ID, read_corpus_table, summarize_pieces
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.session import new_temp_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all rows if there are no labels.

    Empty texts are scored normally, and duplicate rows are either all kept or all dropped.
    """
    train_labels = read_corpus_table(spark, sf_dir, "labels").where(~is_held_out())
    return drop_low_quality(docs, fit_quality_model(docs, train_labels))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping the smallest doc_id in each group.

    Null and empty texts are treated as equal. Null ids sort last, ties are broken by text hash,
    and identical rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all documents containing a benchmark item, including duplicates. Keep empty texts."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and null text stays null."""
    return mask_pii(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return one row per piece, with its token ids.

    Null or empty text yields only the end token. Ties in curve order are broken by doc_id, and
    duplicate rows are all packed.
    """
    return summarize_pieces(pack_documents(docs, PACKING_END_ID), "ids")


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the packed pieces.

    Each stage's output is written to `target/<stage name>` and read back, so losing an executor
    only recomputes part of one stage. `target` defaults to a new path in the shared directory.
    """
    target = target or new_temp_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with freeing_stored(spark):
            write_table(stage(spark, docs, sf_dir), f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
