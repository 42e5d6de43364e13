"""Group the spelling variants in a corpus under their more frequent forms.

Two words are a *near pair* if their Levenshtein distance, in code points, is 1. Pairs are found
with a distributed trie of letter counts (see `count_trie`), whose sorted leaves are
range-partitioned into *branches* of roughly equal size. A small trie of the partition boundaries
routes each word to the branch that indexes it and to only those branches its search can reach.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby, pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    concat_ranges,
    find_run_offsets,
    split_batches_by_bytes,
)
from tallyhouse.llm.count_trie import N_GROUPS, CountTrie, WordArray, WordTrie
from tallyhouse.llm.frames import salted_join, text_column
from tallyhouse.operators.frames import materialize, repartition_for_parallelism

# Regex character class for the Latin letters of ISO 8859-1, excluding A-Z.
LETTERS = r"[a-zÀ-ÿ]"

# Branch boundaries are estimated from a sample of vectors (at most 16 MB) and don't affect results.
MAX_BRANCHES = 1 << 16
_SAMPLES_PER_BRANCH = 16

_CHUNK_CHARS = 1 << 16
_BATCH_BYTES = 1 << 20


def extract_word_occurrences(
    docs: DataFrame, min_length: int = 1, letter_pattern: str = LETTERS
) -> DataFrame:
    """Return a (doc_id, word) row for each maximal run of at least `min_length` letters.

    Only A-Z are lowercased. Null and empty texts yield no rows, and input rows are not
    deduplicated. Long texts are processed in full, but are first chunked at word boundaries so
    that their words are never all in memory at once.
    """
    lowercased = F.translate(text_column(), ascii_uppercase, ascii_lowercase)
    chunk_pattern = F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+{letter_pattern}*+")
    is_long = F.octet_length("text") > _CHUNK_CHARS
    chunks = F.when(is_long, F.regexp_extract_all("text", chunk_pattern, 0)).otherwise(
        F.array("text")
    )
    words = F.regexp_extract_all(
        "text", F.lit(f"{letter_pattern}{{{max(min_length, 1)},}}+"), 0
    )
    return (
        docs.select("doc_id", lowercased.alias("text"))
        .select("doc_id", F.explode(chunks).alias("text"))
        .select("doc_id", F.explode(words).alias("word"))
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    min_ratio: float = 2,
) -> DataFrame:
    """Map each word to its canonical spelling.

    Returns one row per `word` with at least `min_length` code points and `min_count` occurrences.
    `n` is its frequency and `n_near` its number of neighbours at edit distance 1. `form` is the
    most frequent neighbour (ties go to the first in code-point order), provided it is at least
    `min_ratio` times as frequent; otherwise `form` and `form_n` are null. `root` is the end of the
    chain of forms, which may be the word itself.

    Null and empty words are ignored, and there is no maximum word length. Other columns are
    ignored regardless of name. Empty input gives empty output.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must be over 1, or forms could lead in a circle.")
    vocabulary = materialize(
        occurrences.groupBy("word")
        .agg(F.count("*").alias("n"))
        .where((F.col("n") >= min_count) & (F.length("word") >= max(min_length, 1)))
    )
    neighbours = (
        find_near_pairs(vocabulary)
        .selectExpr(
            "stack(2, word, near, near_n, near, word, n) AS (word, near, near_n)"
        )
        .groupBy("word")
        .agg(
            F.count("*").alias("n_near"),
            F.expr("min(struct(-near_n, near, near_n)) AS best"),
        )
    )
    form = F.when(F.col("best.near_n") >= min_ratio * F.col("n"), F.col("best"))
    words = vocabulary.join(neighbours, "word", "left").select(
        "word",
        form["near"].alias("form"),
        F.coalesce(form["near"], "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        form["near_n"].alias("form_n"),
    )
    return _resolve_canonical_forms(words)


def find_near_pairs(vocabulary: DataFrame, words_per_branch: int = 20_000) -> DataFrame:
    """Return each pair of words at edit distance 1 once, as (word, n, near, near_n).

    `vocabulary` must be materialized and contain distinct (word, n) rows. A task indexes one branch
    of about `words_per_branch` words at a time (the build side) and streams the `is_visitor` rows
    against it (the probe side). A larger leaf is split across several branches, and each is probed.
    """
    boundary_trie = CountTrie(_cuts(vocabulary, words_per_branch))

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "word", _BATCH_BYTES):
            yield from _route_to_branches(batch, boundary_trie)

    def search_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed_branch = None
        for (branch, is_probe), parts in groupby(
            _split_by_branch_and_role(batches), _get_branch_and_role
        ):
            if not is_probe:
                indexed_branch = branch
                build_rows = pa.concat_batches(list(parts))
                trie = WordTrie(WordArray.of(build_rows["word"]))
            elif branch == indexed_branch:
                for probe_rows in split_batches_by_bytes(parts, "word", _BATCH_BYTES):
                    yield _find_branch_pairs(probe_rows, build_rows, trie)

    routed = vocabulary.select("word", "n", F.xxhash64("word").alias("lot")).mapInArrow(
        route_batches,
        "word string, n long, vector binary, branch long, is_visitor boolean",
    )
    return (
        repartition_for_parallelism(routed, "branch")
        .sortWithinPartitions("branch", "is_visitor", "vector")
        .mapInArrow(search_branches, "word string, n long, near string, near_n long")
    )


def _cuts(vocabulary: DataFrame, words_per_branch: int) -> np.ndarray:
    """Sample the vocabulary and return the sorted boundary vectors between branches."""
    n_words = vocabulary.count()
    n_samples = _SAMPLES_PER_BRANCH * min(
        math.ceil(n_words / words_per_branch), MAX_BRANCHES
    )
    sample = vocabulary.sample(min(n_samples / max(n_words, 1), 1.0), seed=0)
    vectors = (
        sample.select(F.arrow_udf(_vectorize_words, "binary")("word"))
        .toArrow()
        .column(0)
    )
    sorted_vectors = get_bytes_and_offsets(vectors.combine_chunks().sort())[0].reshape(
        -1, N_GROUPS
    )
    return sorted_vectors[_SAMPLES_PER_BRANCH::_SAMPLES_PER_BRANCH]


def _vectorize_words(words: pa.Array) -> pa.Array:
    return to_binary_array(
        WordArray.of(words).vectors().ravel(), N_GROUPS * np.arange(len(words) + 1)
    )


def _route_to_branches(
    words: pa.RecordBatch, boundary_trie: CountTrie
) -> Iterator[pa.RecordBatch]:
    """Emit one build row per word, plus a probe row for each branch its search can reach."""
    hashes = words["lot"].to_numpy()
    words = words.drop_columns("lot").append_column(
        "vector", _vectorize_words(words["word"])
    )
    vectors = get_bytes_and_offsets(words["vector"])[0].reshape(-1, N_GROUPS)

    build_branches = np.empty(len(words), np.int64)
    for word_idx, low, high in boundary_trie.search(
        vectors, budget=False, dead_ends=True
    ):
        build_branches[word_idx] = low + hashes[word_idx] % (high - low + 1)
    probe_keys = [
        concat_ranges(low, high - low + 1) * len(words)
        + np.repeat(word_idx, high - low + 1)
        for word_idx, low, high in boundary_trie.search(vectors, dead_ends=True)
    ]
    probe_branches, probe_idx = np.divmod(
        np.unique(np.concatenate(probe_keys)), len(words)
    )
    for rows, branch, is_probe in (
        (words, build_branches, False),
        (words.take(probe_idx), probe_branches, True),
    ):
        rows = rows.append_column("branch", pa.array(branch))
        yield rows.append_column("is_visitor", pa.repeat(is_probe, len(rows)))


def _split_by_branch_and_role(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group_keys = 2 * batch["branch"].to_numpy() + batch["is_visitor"].to_numpy(
            zero_copy_only=False
        )
        for start, end in pairwise(find_run_offsets(group_keys)):
            yield batch[start:end]


def _get_branch_and_role(part: pa.RecordBatch) -> tuple[int, bool]:
    return part["branch"][0].as_py(), part["is_visitor"][0].as_py()


def _find_branch_pairs(
    probe_rows: pa.RecordBatch, build_rows: pa.RecordBatch, trie: WordTrie
) -> pa.RecordBatch:
    pair_keys = [
        a * len(build_rows) + b for a, b in trie.near(WordArray.of(probe_rows["word"]))
    ]
    a, b = np.divmod(
        np.unique(np.concatenate([np.zeros(0, np.int64), *pair_keys])), len(build_rows)
    )
    a, b = probe_rows.take(a), build_rows.take(b)
    # Words with the same leaf and length match in both directions, so deduplicate those pairs.
    is_symmetric = pc.and_(
        pc.equal(a["vector"], b["vector"]),
        pc.equal(pc.utf8_length(a["word"]), pc.utf8_length(b["word"])),
    )
    pairs = pa.record_batch(
        {"word": a["word"], "n": a["n"], "near": b["word"], "near_n": b["n"]}
    )
    return pairs.filter(
        pc.invert(pc.and_(is_symmetric, pc.greater(a["word"], b["word"])))
    )


def _resolve_canonical_forms(words: DataFrame) -> DataFrame:
    """Resolve each `root` by pointer jumping: replace it with its own root until convergence.

    Each iteration doubles the distance covered, and counts grow geometrically along a chain of
    forms, so only a few iterations are needed.
    """
    columns = words.columns
    words = materialize(words.withColumn("has_moved", F.col("form").isNotNull()))
    while not (unresolved := words.where("has_moved")).isEmpty():
        next_roots = words.where("form IS NOT NULL").selectExpr(
            "word AS root", "root AS further"
        )
        updated = salted_join(unresolved, next_roots, "root", "word").withColumns(
            {
                "root": F.coalesce("further", "root"),
                "has_moved": F.col("further").isNotNull(),
            }
        )
        words = materialize(
            words.where("NOT has_moved").unionByName(updated.drop("further"))
        )
    return words.select(columns)
