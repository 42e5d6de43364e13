"""Exact substring deduplication: find and remove long strings that repeat within a corpus.

A *window* is a fixed number of consecutive bytes or words in one text. Identical windows are
adjacent in a suffix array, but the suffixes of a corpus don't fit in one task. Each window is
therefore keyed by an *anchor*, the minimum hash of its shorter substrings (a minimizer), which
identical windows share. Consecutive windows with the same anchor form a *passage*. Passages are
deduplicated by SHA-256 digest, keeping a count, so that duplicates don't cause skew. Distinct
passages with a recurring anchor are then partitioned by anchor and grouped into batches, whose
suffixes are sorted column by column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.values import let
from tallyhouse.llm.arrays import split_batches_by_bytes, rebatch_by_key
from tallyhouse.llm.frames import (
    batches_within,
    bytes_column,
    document_key,
    freeing_stored,
    make_arrow_udf,
    stored,
    write_table,
)
from tallyhouse.llm.passages import (
    SCAN_UNITS,
    WORD_CODE_BYTES,
    split_passages,
    find_repeats,
    word_codes,
)
from tallyhouse.llm.shared_files import work_files
from tallyhouse.operators.frames import (
    broadcast_if_small,
    materialize_lookup,
    repartition_for_parallelism,
)
from tallyhouse.session import new_temp_path
from tallyhouse.sources.files import Location

_COLLECTION_UNITS = 1 << 20
# Sending a batch of texts to Python keeps several copies of it in off-heap memory.
_BATCH_BYTES = 4 << 20
_EMPTY_SPANS = "CAST(array() AS array<struct<start: bigint, end: bigint>>)"


class _SearchConfig(NamedTuple):
    """Window size in units, bytes per unit, encoder, skew threshold and scratch folder.

    `encode` converts `data` to units. If it is None, the data is used as is.
    """

    window: int
    unit: int
    encode: Callable[[bytes], bytes] | None
    crowd: int
    folder: str


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    skew_threshold: int = 512,
    work_folder: str | None = None,
    min_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that occurs more than once.

    All occurrences are removed, including those within one document, overlapping or not. Returns
    one row per input row: doc_id, n_bytes, spans (the maximal removed ranges, as start and
    exclusive end) and kept (the remaining bytes, which may be cut inside a multi-byte character).

    A repeat of many short words can fall below `min_bytes`. If `min_words` is set, the same search
    also runs on whitespace-delimited words. It removes nothing, but adds `word_spans`: the 0-based
    word ranges covered by a repeated sequence of `min_words` words.

    Nothing is removed from null, empty or short texts, and empty input yields no rows. Duplicate
    rows count as repeats of each other. Other columns are ignored, regardless of name. A very long
    text is hashed in chunks, but a few full copies of it are held in memory.

    An anchor with more than `skew_threshold` distinct passages is split using longer anchors.
    Temporary sort files are written to `work_folder`, which defaults to a path in the shared folder
    and must be accessible to PyArrow.
    """
    spark = docs.sparkSession
    folder = Location(spark, work_folder or new_temp_path(spark, "suffixes")).uri()
    configs = {"spans": _SearchConfig(min_bytes, 1, None, skew_threshold, folder)}
    if min_words is not None:
        configs["word_spans"] = _SearchConfig(
            min_words, WORD_CODE_BYTES, word_codes, skew_threshold, folder
        )

    texts = annotated = docs.select(
        document_key().alias("key"), bytes_column().alias("data")
    )
    for name, config in configs.items():
        spans = _find_repeated_spans(texts, config).toDF("key", name)
        annotated = annotated.join(
            broadcast_if_small(spans, f"size({name})"), "key", "left"
        )
        annotated = annotated.withColumn(
            name, F.expr(f"coalesce({name}, {_EMPTY_SPANS})")
        )

    segments_expr = """zip_with(
        array(0L) || spans.end,
        spans.start || array(bigint(length(text))),
        (start, end) -> string(substring(text, int(start) + 1, int(end - start))))"""
    kept_expr = let("text", "data", f"binary(array_join({segments_expr}, ''))")
    columns = [
        "key.doc_id",
        "bigint(length(data)) AS n_bytes",
        "spans",
        f"{kept_expr} AS kept",
    ]
    return annotated.selectExpr(*columns, *(configs.keys() - {"spans"}))


def _find_repeated_spans(texts: DataFrame, config: _SearchConfig) -> DataFrame:
    """Return a materialized (key, spans) table of texts with repeats, freeing intermediate data."""
    spark = texts.sparkSession
    folder = new_temp_path(texts.sparkSession, "repeats")
    anchor_sizes = sorted(
        {max(1, config.window * percent // 100) for percent in (40, 92, 100)}
    )
    with freeing_stored(spark), batches_within(spark, _BATCH_BYTES):
        windows = _find_repeated_windows(
            texts.withColumn("copies", F.lit(1)), config, anchor_sizes
        )
        spans = _merge_window_runs(windows, config.window)
        write_table(spans, folder)
    return spark.read.schema(spans.schema).parquet(folder)


def _find_repeated_windows(
    texts: DataFrame, config: _SearchConfig, anchor_sizes: Sequence[int]
) -> DataFrame:
    """Map texts (key, data, copies) to runs of repeated windows (key, first start, last start)."""
    window, unit, _, skew_threshold, folder = config
    candidates = _find_candidate_passages(texts, config, anchor_sizes[0])
    passages = _attach_passage_data(_deduplicate_passages(candidates), texts, config)
    # The last anchor covers the whole window, so its passages differ only on a hash collision.
    is_skewed = (F.col("variants") > skew_threshold) & F.lit(len(anchor_sizes) > 1)

    def find_partition_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with work_files(folder) as scratch_fs:
            for batch in rebatch_by_key(batches, "anchor", _COLLECTION_UNITS // window):
                yield find_repeats(batch, unit, window, scratch_fs)

    matches = (
        repartition_for_parallelism(passages.where(~is_skewed), "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(find_partition_repeats, "digest binary, first long, last long")
    )
    skewed = passages.where(is_skewed).selectExpr("digest AS key", "data", "copies")
    if not skewed.isEmpty():
        skewed_matches = _find_repeated_windows(
            skewed, config._replace(encode=None), anchor_sizes[1:]
        )
        runs = _merge_window_runs(skewed_matches, 1).selectExpr("key", "inline(spans)")
        matches = matches.union(runs.selectExpr("key", "start", "end - 1"))
    occurrences = candidates.join(matches, "digest")
    return occurrences.selectExpr(
        "key", "start + first AS first", "start + last AS last"
    )


def _merge_window_runs(windows: DataFrame, size: int) -> DataFrame:
    """Merge runs of windows of length `size` into maximal `spans` per key."""
    run = f"struct(first AS start, last + {size} AS end)"
    first_runs = "filter(runs, (run, i) -> i = 0 OR run.start > runs[i - 1].end)"
    last_runs = (
        "filter(runs, (run, i) -> i + 1 = size(runs) OR runs[i + 1].start > run.end)"
    )
    spans = f"zip_with({first_runs}, {last_runs}, (a, b) -> struct(a.start AS start, b.end AS end))"
    runs_by_key = windows.groupBy("key").agg(
        F.expr(f"sort_array(collect_set({run})) AS runs")
    )
    return runs_by_key.selectExpr("key", f"{spans} AS spans")


def _find_candidate_passages(
    texts: DataFrame, config: _SearchConfig, anchor_size: int
) -> DataFrame:
    """Return the locations, without the data, of passages whose anchor occurs more than once.

    Encoding and splitting share one function, as each would otherwise need its own Python worker.
    """
    window = config.window
    unit = config.unit
    encode = config.encode

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if encode:
                encoded = pa.array(
                    [encode(text.as_py()) for text in batch["data"]], pa.binary()
                )
                batch = batch.drop_columns("data").append_column("data", encoded)
                batch = batch.filter(
                    pc.greater_equal(pc.binary_length(encoded), window * unit)
                )
            chunks = split_batches_by_bytes([batch], "data", SCAN_UNITS * unit)
            if results := [
                result
                for chunk in chunks
                for result in split_passages(chunk, unit, window, anchor_size)
            ]:
                yield pa.concat_batches(results)

    passages = stored(
        texts.where(
            F.length("data") >= (window if encode else window * unit)
        ).mapInArrow(
            encode_and_split,
            f"key {texts.schema['key'].dataType.simpleString()}, copies int, start int, size int, "
            "anchor long, recurs boolean, digest binary",
        ),
        "passages",
    )
    anchor_counts = passages.groupBy("anchor").agg(
        F.expr("sum(copies + int(recurs)) AS n")
    )
    repeated_anchors = materialize_lookup(
        _limit_partitions(anchor_counts.where("n > 1").select("anchor"), passages)
    )
    return stored(passages.join(repeated_anchors, "anchor", "left_semi"), "suspects")


def _deduplicate_passages(candidates: DataFrame) -> DataFrame:
    """Return distinct passages with one location, `copies` (max 2) and `variants` per anchor."""
    distinct = candidates.groupBy("anchor", "digest").agg(
        F.expr("int(least(sum(copies), 2)) AS copies"),
        F.min(F.struct("key", "start", "size")).alias("place"),
    )
    distinct = stored(_limit_partitions(distinct, candidates), "distinct-passages")
    variants = (
        distinct.groupBy("anchor")
        .agg(F.count("*").alias("variants"))
        .where("variants > 1")
    )
    variants = materialize_lookup(_limit_partitions(variants, distinct))
    return distinct.join(variants, "anchor", "left").fillna(1, ["variants"])


def _limit_partitions(df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Coalesce a reduced DataFrame to its source's file count, or the core count if larger."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(len(source_df.inputFiles()), n_cores))


def _attach_passage_data(
    passages: DataFrame, texts: DataFrame, config: _SearchConfig
) -> DataFrame:
    """Extract each distinct passage's `data` from its source text, skipping all other texts."""
    metadata = F.struct(
        "anchor", "digest", "copies", "variants", "place.start", "place.size"
    )
    passages_by_key = passages.groupBy("place.key").agg(
        F.collect_list(metadata).alias("wanted")
    )
    keys = materialize_lookup(
        _limit_partitions(passages.select("place.key").distinct(), passages)
    )
    source_texts = (
        texts.join(keys, "key", "left_semi")
        .select("key", "data")
        .dropDuplicates(["key"])
    )
    data_expr = (
        f"substring(text, {config.unit} * w.start + 1, {config.unit} * w.size) AS data"
    )
    passages_expr = f"transform(wanted, w -> struct(w.anchor, w.digest, w.copies, w.variants, {data_expr}))"
    encode = make_arrow_udf(config.encode, "binary") if config.encode else F.col
    encoded = source_texts.join(passages_by_key, "key").withColumn(
        "data", encode("data")
    )
    return stored(
        encoded.selectExpr(f"inline({let('text', 'data', passages_expr)})"),
        "passage-units",
    )
