"""Bloom filters on the ids in ballot header folders.

Each filter is a split-block Bloom filter stored as a Parquet table. An id's hash selects one block
and sets one bit in each of its eight words. The filter is built with an aggregation and probed with
a join, so it never has to fit in one machine's memory. The false positive rate is about 1 in
50,000, and there are no false negatives.

A folder with a filter is named `filtered-<number of blocks>` and stores it in `_filter/rows`. Both
the data and the filter are immutable, so the filter can't become stale.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.values import exprs
from tallyhouse.operators.frames import materialize_lookup, union_all
from tallyhouse.sources.schemas import BALLOT
from tallyhouse.sources.store import Writer

# Below this threshold, scanning the ids is faster than probing a filter.
MIN_BLOOM_FILTER_IDS = 100_000

_IDS_PER_BLOCK = 16
# Ids are sorted, so small Parquet pages let selective lookups skip most of the data.
_PAGE_ROWS = 2_000

_BLOOM_FOLDER_PATTERN = re.compile(r"/filtered-(\d+)$")
_BIT_MASK_EXPRS = {
    f"word{n}": f"shiftleft(1L, int(xxhash64(id, 1) >> {6 * n} & 63))" for n in range(8)
}
_BLOOM_FILTER_SCHEMA = ", ".join(
    f"{name} bigint" for name in ("block", *_BIT_MASK_EXPRS)
)


def make_bloom_filter_writer(headers: DataFrame, min_ids: int | None = None) -> Writer:
    """Return a `ballot` writer for headers already sorted by id. Small inputs get no filter."""

    def write(path: str) -> str:
        n_ids = headers.count()
        writer = headers.selectExpr(*BALLOT.casts).write
        if n_ids < (MIN_BLOOM_FILTER_IDS if min_ids is None else min_ids):
            writer.parquet(path)
            return path
        n_blocks = math.ceil(n_ids / _IDS_PER_BLOCK) or 1
        folder = f"{path}/filtered-{n_blocks}"
        writer.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet(folder)
        blocks = headers.groupBy(F.expr(f"pmod(xxhash64(id), {n_blocks}L) AS block"))
        word_aggregates = exprs(
            *(f"bit_or({mask}) AS {word}" for word, mask in _BIT_MASK_EXPRS.items())
        )
        blocks.agg(*word_aggregates).write.parquet(f"{folder}/_filter/rows")
        return folder

    return write


def has_filter(folder: str) -> bool:
    return bool(_BLOOM_FOLDER_PATTERN.search(folder))


def probe_bloom_filters(ids: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Return (folder_no, id) for each `id` that the filter of `folders[folder_no]` might contain.

    The filters aren't shuffled if the probe count is small enough for a broadcast join.
    """
    block_counts = ", ".join(
        f"{_BLOOM_FOLDER_PATTERN.search(folder)[1]}L" for folder in folders
    )
    probes = (
        ids.select("id")
        .distinct()
        .selectExpr("id", f"posexplode(array({block_counts})) AS (folder_no, n_blocks)")
        .selectExpr("id", "folder_no", "pmod(xxhash64(id), n_blocks) AS block")
    )
    reader = ids.sparkSession.read.schema(_BLOOM_FILTER_SCHEMA)
    blocks = union_all(
        reader.parquet(f"{folder}/_filter/rows").selectExpr(
            "*", f"{folder_no} AS folder_no"
        )
        for folder_no, folder in enumerate(folders)
    )
    has_all_bits = " AND ".join(
        f"({word} & {mask}) <> 0" for word, mask in _BIT_MASK_EXPRS.items()
    )
    hits = blocks.join(materialize_lookup(probes), ["folder_no", "block"]).where(
        has_all_bits
    )
    return hits.select("folder_no", "id")
