"""Detect short benchmark items in long documents using only built-in Spark functions.

An item's containment in a document is the fraction of its distinct word shingles that appear in the
document. Unlike Jaccard similarity, it doesn't decrease as the document grows.

1. Items are partitioned by size, in powers of two. An item shorter than the shingle width becomes a
   single narrower shingle, and each such width gets its own partition.
2. Each item gets a bottom-k MinHash signature, where k slightly exceeds the number of missing
   shingles allowed for the largest items in its partition. Hashes shared with other items rank last
   and are used only when necessary, so a phrase common to many items generates no candidates.
3. A partition's cutoff is the largest hash in its signatures. A document's MinHash sketch holds its
   hashes up to the cutoff of the partitions whose minimum size it meets.
4. A pair is a candidate if the number of signature hashes absent from the sketch is at most the
   item's allowed number of missing shingles. This guarantees no false negatives.
5. Only candidate pairs are verified against the actual shingles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.functions.values import let
from tallyhouse.llm.frames import document_key, unique_column_name, text_column
from tallyhouse.operators import frames
from tallyhouse.operators.frames import (
    broadcast_if_small,
    materialize_lookup,
    materialize,
)

# Minimum number of an item's signature hashes a document must match, if the item has that many.
_MIN_MATCHES = 2
_BLOOM_FILTER_WORDS = 1 << 20
_HASHED = "xxhash64({})"
_JOINED = "concat_ws(' ', {})"

# Scripts without spaces: Thai and Lao, Myanmar, Khmer, and Chinese and Japanese characters.
_UNSPACED_SCRIPTS = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}"
    r"\x{3000}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}"
)
_LETTER = r"\p{L}\p{M}\p{N}"
_WORDS_EXPR = f"regexp_extract_all(lower(text), r'[a-z[{_LETTER}&&[^{_UNSPACED_SCRIPTS}]]]+|[{_LETTER}]', 0)"


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Find the pairs of document and item (item_id, text) with containment of at least `threshold`.

    Returns key (the `document_key`, which includes doc_id), item_id and containment. Duplicate rows
    on either side produce a single pair. Words are lowercased runs of letters and digits; in
    scripts without spaces, each character is a word. An item shorter than `shingle_words` matches
    wherever all its words appear consecutively.

    Null texts and texts without words never match, and the result is empty if either input is.
    Other columns are ignored, regardless of name. Long texts are not split or truncated, so a task
    holds all of a text's words and their hashes in memory.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be over 0 and at most 1.")
    items = materialize(_prepare_items(items, threshold, shingle_words))
    signatures = materialize(_build_signatures(items, threshold))
    partitions = (
        signatures.groupBy("width", "size_class")
        .agg(
            F.min("n_needed").alias("min_size"),
            F.max(F.array_max("signature")).alias("cutoff"),
        )
        .collect()
    )
    widths = sorted({shingle_words, *(partition.width for partition in partitions)})
    texts = docs.select(document_key().alias("key"), text_column().alias("text"))
    sketches = texts.selectExpr(
        "key", f"explode({_build_sketch_expr(partitions, widths)}) AS hash"
    )
    candidates = materialize(
        _matches(sketches, signatures).where("matches >= matches_needed")
    )
    return _verified(candidates.select("key", "item"), texts, items, widths)


def build_contamination_report(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return doc_id, contaminated, n_items and the maximum containment (or 0) per row of `docs`."""
    match_stats = (
        find_benchmark_items(docs, items, threshold, shingle_words)
        .groupBy("key")
        .agg(F.count("*").alias("n_items"), F.max("containment").alias("containment"))
    )
    return (
        docs.select(document_key().alias("key"))
        .join(match_stats, "key", "left")
        .selectExpr(
            "key.doc_id",
            "n_items IS NOT NULL AS contaminated",
            "n_items",
            "containment",
        )
        .fillna(0, ["n_items", "containment"])
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return the rows of `docs` that contain no benchmark item, unchanged."""
    key_col = unique_column_name(docs, "key")
    matches = find_benchmark_items(docs, items, threshold, shingle_words)
    contaminated_keys = materialize_lookup(matches.select(F.col("key").alias(key_col)))
    return docs.join(contaminated_keys, document_key() == F.col(key_col), "left_anti")


def _prepare_items(items: DataFrame, threshold: float, shingle_words: int) -> DataFrame:
    def build_shingles_expr(template: str) -> str:
        return f"array_distinct({_map_shingles(template, shingle_words, at_least=1)})"

    return (
        items.select("item_id", text_column().alias("text"))
        .distinct()
        .selectExpr("item_id", f"explode(array({_WORDS_EXPR})) AS words")
        .where("size(words) > 0")
        .selectExpr(
            "monotonically_increasing_id() AS item",
            "item_id",
            f"least(size(words), {shingle_words:d}) AS width",
            f"{build_shingles_expr(_JOINED)} AS shingles",
            f"{build_shingles_expr(_HASHED)} AS hashes",
            "size(shingles) AS n_shingles",
            f"int(ceil({threshold}BD * n_shingles)) AS n_needed",
            "int(ceil(log2(n_shingles))) AS size_class",
        )
    )


def _build_signatures(items: DataFrame, threshold: float) -> DataFrame:
    """Build each item's signature. Any `may_miss` + 1 hashes suffice to avoid false negatives."""
    group_cols = ["item", "width", "size_class", "n_needed", "may_miss"]
    item_hashes = items.selectExpr(
        "*", "n_shingles - n_needed AS may_miss", "explode(hashes) AS hash"
    )
    shared_hashes = (
        item_hashes.groupBy("hash")
        .agg(F.count("*").alias("n_items"))
        .where("n_items > 1")
    )
    max_shingles = "shiftleft(1L, size_class)"
    target_length = (
        f"{max_shingles} - ceil({threshold}BD * {max_shingles}) + {_MIN_MATCHES}"
    )
    is_selected = f"i <= may_miss OR (i < {target_length} AND value.n_items IS NULL)"
    return (
        item_hashes.join(materialize_lookup(shared_hashes), "hash", "left")
        .groupBy(group_cols)
        .agg(F.expr("sort_array(collect_list(struct(n_items, hash))) AS rarest_first"))
        .selectExpr(
            *group_cols,
            f"filter(rarest_first, (value, i) -> {is_selected}).hash AS signature",
        )
    )


def _build_sketch_expr(partitions: Sequence[Row], widths: Sequence[int]) -> str:
    def build_width_expr(width: int) -> str:
        predicates = [
            f"(hash <= {partition.cutoff}L AND size(hashes) >= {partition.min_size})"
            for partition in sorted(partitions, key=lambda partition: -partition.cutoff)
            if partition.width == width
        ]
        filter_expr = f"filter(hashes, hash -> {' OR '.join(predicates) or 'false'})"
        return let("hashes", _map_shingles(_HASHED, width), filter_expr)

    return let(
        "words",
        _WORDS_EXPR,
        f"array_distinct(concat({', '.join(map(build_width_expr, widths))}))",
    )


def _matches(sketches: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return `matches` and `matches_needed` per document-item pair that shares a signature hash."""
    signature_hashes = signatures.selectExpr(
        "item",
        "size(signature) - may_miss AS matches_needed",
        "explode(signature) AS hash",
    )
    if signature_hashes.count() <= frames.MAX_BROADCAST_ROWS:
        joined = sketches.join(F.broadcast(signature_hashes), "hash")
    else:
        joined = _apply_bloom_filter(sketches, signature_hashes).join(
            signature_hashes, "hash"
        )
    return joined.groupBy("key", "item", "matches_needed").agg(
        F.count("*").alias("matches")
    )


def _apply_bloom_filter(sketches: DataFrame, values: DataFrame) -> DataFrame:
    """Use a fixed-size Bloom filter to drop most non-matching hashes during the scan."""
    word_index = F.expr(f"hash & {_BLOOM_FILTER_WORDS - 1}")
    bitmask = " | ".join(
        f"shiftleft(1L, int(hash >> {shift} & 63))" for shift in (24, 30, 36)
    )
    bloom_filter = values.groupBy(word_index.alias("word")).agg(
        F.expr(f"bit_or({bitmask}) AS bits")
    )
    joined = sketches.withColumn("word", word_index).join(
        F.broadcast(bloom_filter), "word"
    )
    return joined.where(f"(({bitmask}) & ~bits) = 0").select(sketches.columns)


def _verified(
    candidates: DataFrame, texts: DataFrame, items: DataFrame, widths: Sequence[int]
) -> DataFrame:
    pair_cols = ["key", "item", "item_id", "n_shingles", "n_needed"]
    candidate_items = items.join(
        candidates.select("item").distinct(), "item", "left_semi"
    )
    item_shingles = materialize(
        candidate_items.selectExpr(*pair_cols[1:], "explode(shingles) AS shingle")
    )
    item_shingles = broadcast_if_small(
        item_shingles, "1 + octet_length(shingle) DIV 32"
    )
    shingle_exprs = ", ".join(_map_shingles(_JOINED, width) for width in widths)
    distinct_shingles_expr = let(
        "words", _WORDS_EXPR, f"array_distinct(concat({shingle_exprs}))"
    )
    doc_shingles = (
        texts.join(broadcast_if_small(candidates.select("key")), "key", "left_semi")
        .dropDuplicates(["key"])
        .selectExpr("key", f"explode({distinct_shingles_expr}) AS shingle")
        .join(item_shingles, "shingle", "left_semi")
    )
    return (
        candidates.join(item_shingles, "item")
        .join(doc_shingles, ["key", "shingle"], "left_semi")
        .groupBy(pair_cols)
        .agg(F.count("*").alias("n_shared"))
        .where("n_shared >= n_needed")
        .selectExpr("key", "item_id", "n_shared / n_shingles AS containment")
    )


def _map_shingles(template: str, width: int, at_least: int = 0) -> str:
    """Build a SQL array expression that applies `template` to each shingle of `words`.

    The template's function must ignore nulls, which pad shingles that run past the last word.
    """
    word_exprs = ", ".join(f"get(words, i + {offset})" for offset in range(width))
    start_words = f"slice(words, 1, greatest(size(words) - {width - 1}, {at_least}))"
    return f"transform({start_words}, (word, i) -> {template.format(word_exprs)})"
