"""Tests for token encoding, decoding, counting and packing against the Hugging Face `tokenizers` library."""

import hashlib
import json
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from haulsight.llm import bpe, jobs
from haulsight.llm.packing import assemble_sequences, pack
from haulsight.llm.token_counts import count_tokens, count_pre_tokens
from haulsight.llm.vocabulary import Vocabulary, tokenizer_file
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    packed,
    to_sorted_tuples,
    unpacked,
    with_conflicting_columns,
    words,
)

FRAGMENTS = [*" \t\n\xa0\x85\u3000'<|>.9Σİe\u0301日", "  ", "'s", "'LL", "the", "Tion"]
FRAGMENTS += ["<|endoftext|>", "<|startoftext|>"]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_encoding_matches_reference(tokenizer_pair, texts):
    vocabulary, tokenizer = tokenizer_pair
    actual = vocabulary.encode(pa.array(texts, pa.string())).to_pylist()
    assert list(map(unpacked, actual)) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXT_STRATEGY, max_size=6))
def test_batch_encoding_matches_reference(tokenizer_pair, texts):
    assert_encoding_matches_reference(tokenizer_pair, texts)


def test_latin_character_classes_match_reference(tokenizer_pair):
    assert_encoding_matches_reference(
        tokenizer_pair,
        [f"a{c}b 1{c}2 .{c}. {c} {c}{c}  {c}'s" for c in map(chr, range(0x400))],
    )


def test_bpe_merges_match_reference_for_short_and_long_words(tokenizer_pair):
    long_words = ["a" * size for size in (127, 128, 129, 5000)] + [
        "".join(words(1, 3000)),
        "=-" * 999,
        "日本" * 400,
    ]

    assert_encoding_matches_reference(tokenizer_pair, long_words)


def test_decoding_random_ids_matches_reference():
    path = tokenizer_file(jobs.BYTE_VOCABULARY)
    rng = np.random.default_rng(0)
    id_lists = [
        rng.integers(high, size=30).tolist()
        for high in (256, 50_257, 60_000)
        for _ in range(100)
    ] + [[], [50_256]]

    actual = Vocabulary(path).decode(pa.array(map(packed, id_lists), pa.binary()))

    assert actual == Tokenizer.from_file(path).decode_batch(
        id_lists, skip_special_tokens=False
    )


def test_end_of_word_markers_decode_as_spaces():
    vocabulary = Vocabulary(tokenizer_file(jobs.WORD_VOCABULARY))

    assert vocabulary.decode(vocabulary.encode(pa.array(["Hello,\n  Zyzzyva"]))) == [
        "hello , zyzzyva "
    ]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(
        Tokenizer.from_file(tokenizer_file(jobs.BYTE_VOCABULARY)).to_str()
    )
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "NFKC"}})
    )

    with pytest.raises(ValueError, match="not supported"):
        Vocabulary(str(tmp_path / "other.json"))


def test_edge_case_rows_round_trip(spark):
    vocabulary = Vocabulary(tokenizer_file(jobs.BYTE_VOCABULARY))
    encoded = bpe.encode(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), vocabulary
    )
    encoded_with_null = encoded.union(
        spark.createDataFrame([(7, None)], encoded.schema)
    )

    actual = (
        bpe.decode(with_conflicting_columns(encoded_with_null, "ids"), vocabulary)
        .select("doc_id", "text")
        .collect()
    )

    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, text or "") for doc_id, text in [*make_edge_case_rows(), (7, None)]
    )


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    vocabulary = Vocabulary(tokenizer_file(jobs.BYTE_VOCABULARY))
    # Synthetic text with a deliberately invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")

    assert (
        bpe.decode(bpe.encode(malformed_df, vocabulary), vocabulary).first()["text"]
        == "a\ufffdb"
    )


@pytest.mark.parametrize("common", [0, 40])
def test_token_counts_are_independent_of_broadcast_size(
    spark, tokenizer_pair, without_broadcasts, common
):
    vocabulary, tokenizer = tokenizer_pair
    actual = count_tokens(
        with_conflicting_columns(documents(spark, make_edge_case_rows())),
        vocabulary,
        common,
    ).collect()

    expected = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(tokenizer, text)))
        for doc_id, text in make_edge_case_rows()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_count_pre_tokens_returns_one_row_per_pre_token(spark):
    docs = documents(spark, [(1, "The cat"), (2, "the zyzzyva, the"), (3, None)])

    actual = count_pre_tokens(
        docs, Vocabulary(tokenizer_file(jobs.WORD_VOCABULARY))
    ).collect()

    assert to_sorted_tuples(actual) == [
        (b",", 1, 1),
        (b"cat", 1, 1),
        (b"the", 3, 1),
        (b"zyzzyva", 1, 3),
    ]


def assert_sequences_packed(pieces, sequence_length):
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length


@pytest.mark.parametrize("length", [1, 7, 64])
def test_packing_includes_every_token_exactly_once(spark, length):
    rows = [(i, list(range(10, 10 + i * 7 % 40))) for i in range(30)]
    rows += [
        (1, [5, 6]),
        (1, [5, 6]),
        (None, [9]),
        (40, None),
        (41, list(range(3, 900))),
    ]
    encoded = spark.createDataFrame(
        [(doc_id, ids and packed(ids) or None) for doc_id, ids in rows],
        "doc_id int, ids binary",
    )

    pieces = (
        pack(with_conflicting_columns(encoded, "ids").repartition(5), length, end_id=2)
        .coalesce(2)
        .collect()
    )

    assert_sequences_packed(pieces, length)
    reconstructed = []
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        reconstructed += [(piece.doc_id, piece.doc_tokens, [])] * (piece.start == 0)
        assert (piece.doc_id, piece.start) == (
            reconstructed[-1][0],
            len(reconstructed[-1][2]),
        )
        reconstructed[-1][2].extend(unpacked(piece.ids))
    assert to_sorted_tuples(reconstructed) == to_sorted_tuples(
        (doc_id, len(ids or []) + 1, [*(ids or []), 2]) for doc_id, ids in rows
    )


@pytest.mark.parametrize(
    "size, last", [(11, [18, 19, 20, 2]), (10, [18, 19, 2, 0, 0, 0, 0, 0])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, size, last):
    encoded = spark.createDataFrame(
        [(1, packed(range(10, 10 + size)))], "doc_id long, ids binary"
    )

    sequences = (
        assemble_sequences(pack(encoded, 8, end_id=2), 8, pad_id=0)
        .orderBy("sequence_id")
        .collect()
    )

    assert [unpacked(row.ids) for row in sequences] == [list(range(10, 18)), last]
    assert [tuple(row.boundaries[0]) for row in sequences] == [
        (0, 1, 0, 8),
        (0, 1, 8, size - 7),
    ]


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS[:2]])
def test_input_without_tokens(spark, texts):
    vocabulary = Vocabulary(tokenizer_file(jobs.WORD_VOCABULARY))
    docs = documents(spark, enumerate(texts))

    assert [
        row.text
        for row in bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    ] == [""] * len(texts)
    assert [row.n_tokens for row in count_tokens(docs, vocabulary).collect()] == [
        0
    ] * len(texts)
    assert [row.ids for row in pack(bpe.encode(docs, vocabulary), 8, 2).collect()] == [
        packed([2])
    ] * len(texts)


def test_round_trip_job(spark, small_dir, small_rows):
    tokenizer = Tokenizer.from_file(tokenizer_file(jobs.BYTE_VOCABULARY))
    encoded = [
        (doc_id, reference_token_ids(tokenizer, text), text.encode())
        for doc_id, text in small_rows
    ]

    assert to_sorted_tuples(
        jobs.bpe_round_trip(spark, small_dir).collect()
    ) == to_sorted_tuples(
        (
            doc_id,
            len(ids),
            hashlib.sha256(packed(ids)).hexdigest(),
            hashlib.sha256(text).hexdigest(),
        )
        for doc_id, ids, text in encoded
    )


def test_counting_and_packing_jobs(spark, small_dir, small_rows):
    tokenizer = Tokenizer.from_file(tokenizer_file(jobs.WORD_VOCABULARY))
    tokens_by_doc = {
        doc_id: reference_token_ids(tokenizer, text) for doc_id, text in small_rows
    }

    counts = jobs.document_token_counts(spark, small_dir).collect()
    pieces = jobs.packed_pieces(spark, small_dir).collect()

    expected = [
        (
            doc_id,
            len(text.encode()),
            len(tokens_by_doc[doc_id]),
            len(tokens_by_doc[doc_id]) > 2048,
        )
        for doc_id, text in small_rows
    ]
    assert to_sorted_tuples(counts) == to_sorted_tuples(expected)
    assert_sequences_packed(pieces, 4096)
    packed_counts = defaultdict(int)
    for piece in sorted(pieces):
        assert piece.start == packed_counts[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            packed([*tokens_by_doc[piece.doc_id], 2][piece.start :][: piece.length])
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(ids) + 1 for doc_id, ids in tokens_by_doc.items()
    }
