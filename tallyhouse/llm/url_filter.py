"""Allow or block URLs by host and path, using rule lists too large for a task's heap.

Rules are stored in index files that Spark copies to each executor once and that its tasks
memory-map. A file starts with the rule count, the sorted XXH64 keys and the string offsets, all as
little-endian 64-bit integers, followed by one verdict byte per rule and then the rule strings.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from tallyhouse.llm.frames import text_column
from tallyhouse.operators.frames import materialize
from tallyhouse.session import new_temp_path
from tallyhouse.sources.files import Location

VERDICTS = ("allow", "block")
# Must match the seed of Spark's xxhash64, which computes the rule keys.
_SEED = 42
_HOST_AND_PATH_PATTERN = re.compile(rb"://([^/?#]*)([^?#]*)")


class DigestArray:
    """A memory-mapped index file."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, np.uint8, "r"))
        n_rules = int(data[:8].view("<i8")[0])
        keys, offsets, self._verdicts, self._strings = np.split(
            data[8:], np.cumsum([8 * n_rules, 8 * n_rules + 8, n_rules])
        )
        self._keys = keys.view("<i8")
        self._bounds = offsets.view("<i8")

    @staticmethod
    def to_bytes(rules: pa.Table) -> bytes:
        """Serialize a table with columns key, rule and blocks to the index file format."""
        rules = rules.sort_by("key")
        strings, offsets = get_bytes_and_offsets(rules["rule"].combine_chunks())
        header = np.concatenate(
            [[len(rules)], rules["key"].to_numpy(), offsets]
        ).astype("<i8")
        return (
            header.tobytes() + rules["blocks"].to_numpy().tobytes() + strings.tobytes()
        )

    def find(
        self, keys: np.ndarray, candidates: Sequence[bytes]
    ) -> Iterator[tuple[int, str]]:
        """Yield (candidate index, verdict) per match, comparing bytes to reject hash collisions."""
        starts = self._keys.searchsorted(keys)
        n_key_matches = self._keys.searchsorted(keys, "right") - starts
        for candidate_idx, rule_idx in zip(
            lengths_to_row_indices(n_key_matches), concat_ranges(starts, n_key_matches)
        ):
            if (
                self._strings[self._bounds[rule_idx] : self._bounds[rule_idx + 1]].data
                == candidates[candidate_idx]
            ):
                yield candidate_idx, VERDICTS[self._verdicts[rule_idx]]


class RuleIndex(NamedTuple):
    """Index files by hash partition (key % modulus), and rule path lengths by host length."""

    files: dict[int, str]
    modulus: int
    shapes: dict[int, list[int]]


def build_rule_index(
    rules: DataFrame, file_bytes: int = 32 << 20, max_bytes: int = 16 << 30
) -> RuleIndex:
    """Build an index of (host, path, verdict) rules and distribute its files to the executors.

    Rules without a host are ignored, and a null path is treated as empty. If a rule has both
    verdicts, block takes precedence. Files are built and distributed one at a time.

    Raises ValueError if a verdict is invalid or the index exceeds `max_bytes`, the disk space
    limit per executor.
    """
    spark = rules.sparkSession
    host = F.translate(
        "host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    distinct_rules = materialize(
        rules.where("host != ''")
        .groupBy(
            F.concat(host, text_column("path")).alias("rule"),
            F.octet_length(host).alias("split"),
        )
        .agg(
            F.bool_or(F.col("verdict") == "block").alias("blocks"),
            F.bool_and(text_column("verdict").isin(*VERDICTS)).alias("is_valid"),
        )
        .withColumn("key", F.xxhash64("rule"))
    )
    index_bytes, is_valid = distinct_rules.selectExpr(
        "sum(17 + octet_length(rule))", "every(is_valid)"
    ).first()
    if index_bytes is None:
        return RuleIndex({}, 1, {})
    if not is_valid:
        raise ValueError(f"The verdict of each rule must be one of {VERDICTS}.")
    if index_bytes > max_bytes:
        raise ValueError(
            f"The rules need {index_bytes} bytes on each executor; {max_bytes} are allowed."
        )

    def serialize_partition(rules: pa.Table) -> pa.Table:
        return pa.table(
            {"part": rules["part"][:1], "data": [DigestArray.to_bytes(rules)]}
        )

    n_partitions = index_bytes // file_bytes + 1
    folder = new_temp_path(spark, "url-rules")
    files = {}
    partitions = distinct_rules.withColumn(
        "part", F.pmod("key", F.lit(n_partitions))
    ).groupBy("part")
    serialized = partitions.applyInArrow(serialize_partition, "part long, data binary")
    for part, data in serialized.repartitionById(
        n_partitions, F.col("part").cast("int")
    ).toLocalIterator():
        files[part] = f"url-rules-{uuid.uuid4().hex}.index"
        location = Location(spark, f"{folder}/{files[part]}")
        location.publish_bytes(data)
        spark.sparkContext.addFile(location.uri())

    path_lengths = defaultdict(list)
    for host_length, rule_length in (
        distinct_rules.select("split", F.octet_length("rule")).distinct().collect()
    ):
        path_lengths[host_length].append(rule_length - host_length)
    return RuleIndex(files, n_partitions, dict(path_lengths))


def classify_url(
    index: RuleIndex, column: str = "url", default: str = "allow"
) -> Column:
    """Return a struct column with the URL's host, path, matching rule and verdict.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased, and the
    path continues to `?` or `#`. Both are empty if the URL is null or has no `://`. A rule matches
    its host and all subdomains when its path is a prefix of the URL's. The longest match wins, with
    ties going to the longer host. With no match, the rule is null and the verdict is `default`.

    Rows are classified independently: duplicates get the same verdict, other columns are ignored,
    and empty input gives empty output. Long URLs are probed only up to the longest rule's length.
    """

    def classify_batch(urls: pa.Array) -> pa.Array:
        parsed_urls = [
            _parse_host_and_path(url) for url in urls.cast(pa.binary()).to_pylist()
        ]
        candidates_by_url = [
            _get_candidate_rules(host, path, index.shapes) for host, path in parsed_urls
        ]
        url_indices = lengths_to_row_indices(
            np.fromiter(map(len, candidates_by_url), np.int64)
        )
        candidates = np.array(
            [rule for rules in candidates_by_url for rule in rules], object
        )
        keys = np.array(
            [xxh64_intdigest(rule, _SEED) for rule in candidates], np.uint64
        ).view("i8")

        all_matches = []
        for part, file_name in index.files.items():
            probe_indices = np.flatnonzero(keys % index.modulus == part)
            matches = DigestArray(SparkFiles.get(file_name)).find(
                keys[probe_indices], candidates[probe_indices]
            )
            all_matches += [(probe_indices[i], verdict) for i, verdict in matches]
        rules = [None] * len(urls)
        verdicts = [default] * len(urls)
        for i, verdict in sorted(all_matches):
            url_idx, rule = url_indices[i], candidates[i].decode()
            if len(rule) >= len(rules[url_idx] or ""):
                rules[url_idx], verdicts[url_idx] = rule, verdict
        fields = [
            pa.array(field, pa.string())
            for field in (*zip(*parsed_urls), rules, verdicts)
        ]
        return pa.StructArray.from_arrays(fields, ["host", "path", "rule", "verdict"])

    return_type = "host string, path string, rule string, verdict string"
    return F.arrow_udf(classify_batch, return_type)(text_column(column))


def _parse_host_and_path(url: bytes) -> tuple[bytes, bytes]:
    match = _HOST_AND_PATH_PATTERN.search(url)
    return (match[1].lower(), match[2]) if match else (b"", b"")


def _get_candidate_rules(
    host: bytes, path: bytes, path_lengths: dict[int, list[int]]
) -> list[bytes]:
    """Return host suffix + path prefix strings whose lengths are indexed, shortest host first."""
    candidates, dot_idx = [], len(host)
    while dot_idx >= 0:
        dot_idx = host.rfind(b".", 0, dot_idx)
        lengths = path_lengths.get(len(host) - dot_idx - 1, ())
        candidates += [
            host[dot_idx + 1 :] + path[:length]
            for length in lengths
            if length <= len(path)
        ]
    return candidates
