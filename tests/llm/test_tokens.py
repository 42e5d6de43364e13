"""Round-trip tests for tokenization, Re-Pair compression, token shards and sequence packing."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.arrays import sort_by_key
from tallyhouse.llm.grammar import Grammar, re_pair
from tallyhouse.llm.hilbert import hilbert_keys
from tallyhouse.llm.packing import (
    assemble_sequences,
    compute_curve_keys,
    pack_documents,
)
from tallyhouse.llm.token_shards import read_token_shards, write_token_shards
from tallyhouse.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.support import documents, make_edge_case_rows, prose
from tests.support.compare import assert_same_rows, collect_rows

ROWS = [(n * 37 % 101, prose(n * 7, n)) for n in range(101)] + make_edge_case_rows(
    long_words=8000
)


def encoded(rows, end_id):
    encode = Tokenizer.from_file(resolve_tokenizer_path()).encode
    return Counter(
        (doc_id, (*encode(text or "", add_special_tokens=False).ids, end_id))
        for doc_id, text in rows
    )


def decode_token_ids(data):
    return tuple(np.frombuffer(data, "<u4").tolist())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(0)
    fragments = [
        *" \n\t.,!'-asel1é×ñɏ\xa0\u2003\u0301٣世😀<",
        "<|endoftext|>",
        "'s",
        "  ",
        " the",
    ]
    encoder = Encoder(spark, path, max_words=500)
    tokenizer = Tokenizer.from_file(path)
    for batch_size in (1, 2000, 2000):
        texts = ["".join(rng.choices(fragments, k=i % 15)) for i in range(batch_size)]
        ids, offsets = encoder.encode(pa.array(texts), 2)
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
        ]
        assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), max_size=40),
    st.integers(1, 30),
    st.sampled_from([3, 2**16 - 2, 2**16]),
    st.integers(0, 200),
    st.integers(0, 400),
)
def test_grammar_expands_any_slice_to_original_ids(
    phrase, repeats, n_terminals, start, stop
):
    ids = np.array(phrase * repeats, np.uint32) + (n_terminals - 3)
    grammar = Grammar.from_bytes(re_pair(ids, n_terminals, min_count=2).to_bytes())
    assert grammar.expand().tolist() == ids.tolist()
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


def test_re_pair_replaces_most_frequent_pair_and_compresses_repeats():
    ids = np.array([[n, 1, 2] for n in range(10, 30)]).ravel()
    grammar = re_pair(ids, 100)
    assert (grammar.rules.tolist(), grammar.lengths.tolist()) == ([[1, 2]], [2])
    assert grammar.sequence[:4].tolist() == [10, 100, 11, 100]
    assert len(re_pair(np.tile(np.arange(100), 1000), 100).to_bytes()) < 2000
    with pytest.raises(ValueError, match="not a Re-Pair grammar"):
        Grammar.from_bytes(bytes(16))


@pytest.mark.parametrize(("n_ids", "n_terminals"), [(2, 2), (30, 30), (30, 2**16 - 5)])
def test_re_pair_replaces_all_frequent_pairs_regardless_of_rule_count(
    n_ids, n_terminals
):
    rng = random.Random(n_ids)
    phrases = [rng.choices(range(n_ids), k=rng.randint(1, 9)) for _ in range(200)]
    ids = [*range(n_ids), *[0] * 77, *sum(rng.choices(phrases, k=3000), [])]
    grammar = Grammar.from_bytes(re_pair(np.array(ids), n_terminals).to_bytes())
    symbols = "".join(map(chr, grammar.sequence))
    assert max(symbols.count(symbols[i : i + 2]) for i in range(len(symbols) - 1)) == 3
    assert grammar.expand().tolist() == ids and len(grammar.rules) > 100


def test_shard_index_and_packed_pieces_report_token_checksums(spark, tmp_path):
    rows = [(n, prose(n * 40, n)) for n in range(20)] + [(20, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    def checksum(ids):
        return zlib.crc32(np.array(ids, "<u4").tobytes())

    docs = sorted(encoded(rows, 2))
    starts = accumulate((len(ids) for _, ids in docs), initial=0)
    expected = [
        (n, start, len(ids), checksum(ids)) for (n, ids), start in zip(docs, starts)
    ]
    assert_same_rows(queries.token_shard_index(spark, str(tmp_path)), expected)
    ids_by_doc = dict(list(encoded(rows, 0)))
    pieces = queries.packed_pieces(spark, str(tmp_path)).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    for piece in pieces:
        assert piece.ids_crc32 == checksum(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )


def test_sort_by_key_handles_keys_too_wide_to_bit_pack():
    keys, positions = sort_by_key(
        np.array([2**62, 1, 2**62, 0]), np.array([3, 5, 7, 9])
    )
    assert (keys.tolist(), positions.tolist()) == ([0, 1, 2**62, 2**62], [9, 5, 3, 7])


def test_shards_contain_all_documents_in_order(spark, target, many_tasks):
    write_token_shards(documents(spark, ROWS), target, end_id=2, shard_tokens=3000)
    actual = sorted(
        read_token_shards(spark, target).collect(), key=lambda row: row.start
    )
    assert Counter(
        (row.doc_id, decode_token_ids(row.ids)) for row in actual
    ) == encoded(ROWS, 2)
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(row.doc_id for row in actual[2:]),
    ]
    end_offsets = list(accumulate(len(row.ids) // 4 for row in actual))
    assert [row.start + row.n_tokens for row in actual] == end_offsets
    requested_ids = [3, 77, 9005, 123456]
    subset_df = read_token_shards(spark, target, requested_ids)
    assert_same_rows(subset_df, [row for row in actual if row.doc_id in requested_ids])


def test_empty_input_produces_no_shards_or_pieces(spark, target):
    write_token_shards(documents(spark, []), target, end_id=2)
    assert read_token_shards(spark, target).collect() == []
    assert pack_documents(documents(spark, []), end_id=0).collect() == []


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_packed_pieces_fill_sequences_and_reconstruct_documents(spark, many_tasks):
    pieces_df = pack_documents(documents(spark, ROWS), end_id=0, sequence_tokens=256)
    reconstructed, sequences = [], defaultdict(tuple)
    for piece in sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    ):
        doc_id, prefix_ids = reconstructed.pop() if piece.start else (piece.doc_id, ())
        assert (piece.doc_id, piece.start) == (doc_id, len(prefix_ids))
        assert piece.offset == len(sequences[piece.sequence_id])
        assert 0 < piece.length == len(piece.ids) // 4 <= piece.doc_tokens - piece.start
        reconstructed.append((doc_id, prefix_ids + decode_token_ids(piece.ids)))
        sequences[piece.sequence_id] += decode_token_ids(piece.ids)
    assert Counter(reconstructed) == encoded(ROWS, 0)
    assert {
        len(sequences[sequence_id]) for sequence_id in range(len(sequences) - 1)
    } == {256}
    for row in assemble_sequences(pieces_df, pad_id=7, sequence_tokens=256).collect():
        assert decode_token_ids(row.ids)[: row.n_tokens] == sequences[row.sequence_id]

    shuffled_df = documents(spark, ROWS[::-1]).repartition(5)
    assert_same_rows(
        pack_documents(shuffled_df, end_id=0, sequence_tokens=256),
        collect_rows(pieces_df),
    )


def test_packing_matches_per_token_reference_sorted_by_curve_key(spark, many_tasks):
    rows = [(n, prose(n % 17 * 9, n % 17)) for n in range(40)]
    sorted_docs = sorted(
        (
            compute_curve_keys(np.array(ids), np.array([len(ids)]), 6)[0],
            doc_id,
            len(ids),
        )
        for doc_id, ids in encoded(rows, 0)
    )
    tokens = enumerate(
        (doc_id, start) for _, doc_id, size in sorted_docs for start in range(size)
    )
    expected = [
        (*token, *divmod(pos, 64))
        for pos, token in tokens
        if not (token[1] and pos % 64)
    ]
    pieces_df = pack_documents(documents(spark, rows), end_id=0, sequence_tokens=64)
    assert_same_rows(
        pieces_df.select("doc_id", "start", "sequence_id", "offset"), expected
    )


def test_short_sequences_are_padded_unless_length_is_power_of_two(spark):
    rows = [(length, 0, length, bytes(4 * length)) for length in (3, 4)]
    df = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    sequences = assemble_sequences(df, pad_id=7, sequence_tokens=6).collect()
    assert {decode_token_ids(row.ids) for row in sequences} == {
        (0, 0, 0, 7, 7, 7),
        (0, 0, 0, 0),
    }


def test_hilbert_order_clusters_documents_by_language(spark, sample):
    docs_df = spark.read.parquet(f"{sample}/documents.parquet")
    first_pieces_df = (
        pack_documents(docs_df, end_id=0).where("start = 0").join(docs_df, "doc_id")
    )
    languages = np.array(
        collect_rows(first_pieces_df.orderBy("sequence_id", "offset").select("lang"))
    ).ravel()
    random_baseline = sum(
        (count / len(languages)) ** 2 for count in Counter(languages).values()
    )
    assert (languages[1:] == languages[:-1]).mean() > random_baseline + 0.3
