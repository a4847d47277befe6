"""Tests for suffix array deduplication against a brute-force count of every sliding window."""

import hashlib
import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulsight.llm import jobs, suffix_dedup
from haulsight.llm.batches import flatten
from haulsight.llm.suffix_dedup import mark_repeats, remove_repeats
from haulsight.llm.suffix_sort import sort_strings
from tests.llm import brute_force
from tests.llm.building import (
    documents,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
    with_conflicting_columns,
)


def assert_spans_match_brute_force(spark, rows, length, **options):
    actual = mark_repeats(
        with_conflicting_columns(documents(spark, rows)), length, **options
    ).collect()

    expected = brute_force.find_repeated_spans(rows, length)
    assert any(expected)
    assert to_sorted_tuples(
        (row.doc_id, row.text, list(map(tuple, row.spans))) for row in actual
    ) == to_sorted_tuples((*row, spans) for row, spans in zip(rows, expected))


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"a" * 8]), max_size=6).map(
            b"".join
        ),
        min_size=1,
    )
)
def test_multikey_quicksort(strings):
    result = sort_strings(*flatten(pa.array(strings)))

    expected = sorted(strings)
    assert [strings[i] for i in result.order] == expected
    assert result.shared[1:].tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip(expected, expected[1:])
    ]


def test_edge_case_rows_and_min_length_boundary(spark):
    passage = generate_text("passage", 200)
    texts = [
        f"<{passage[:199]}>",
        f"[{passage[:199]}]",
        f"<{passage[300:500]}>",
        f"[{passage[300:500]}]",
    ]
    texts += [
        passage[600:700],
        passage[700:800],
        passage[600:800],
        "x" * 200,
        "y" * 201,
        "\0" * 5000,
        "word " * 300,
    ]
    texts += [
        generate_text("long", 70_000)[262_000:263_000],
        "é" + generate_text("twice", 60)[:250] + "|" + generate_text("one", 60)[-210:],
    ]

    assert_spans_match_brute_force(
        spark, [*enumerate(texts), *make_edge_case_rows()], 200
    )


@pytest.mark.parametrize("length, alphabet", [(8, "abc"), (13, "a\0"), (40, "ab")])
def test_small_alphabets_across_many_buckets_and_blocks(
    spark, monkeypatch, length, alphabet
):
    monkeypatch.setattr(suffix_dedup, "WINDOWS_PER_BLOCK", 50)
    rng = random.Random(length)
    fragments = [
        "".join(rng.choices(alphabet, k=rng.randint(1, length)))
        for _ in range(40 if length < 20 else 12)
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 12))))
        for doc_id in range(60)
    ]

    assert_spans_match_brute_force(spark, rows, length, bucket_bytes=1500)


def test_frequent_passage_is_split_across_buckets(spark, without_broadcasts):
    """Each document also shares the bytes on one side of the passage with exactly one other document."""
    passage = generate_text("hot", 60)
    texts = [
        f"{generate_text(n, 30)} {generate_text(-(n // 2), 3)} {passage[n % 7 :]} {generate_text(n % 40, 2)} {n}"
        for n in range(80)
    ]

    assert_spans_match_brute_force(
        spark, list(enumerate(texts + [passage] * 40)), 200, bucket_bytes=12_000
    )


def test_remove_repeats_preserves_valid_utf8_and_unique_texts(spark):
    """In UTF-8, é and © share their last byte, and ä and ö share their first byte."""
    passage = generate_text("passage", 50)
    rows = [
        (1, f"one é{passage}ä end"),
        (2, f"two ©{passage}ö"),
        (3, passage),
        (4, "clean"),
        (5, None),
    ]

    actual = remove_repeats(documents(spark, rows)).select("doc_id", "text").collect()

    assert dict(actual) == {1: "one  end", 2: "two ", 3: "", 4: "clean", 5: None}


def test_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_repeated_passages_job(spark, small_dir, small_rows):
    expected = []
    for (doc_id, text), spans in zip(
        small_rows, brute_force.find_repeated_spans(small_rows, 200)
    ):
        remaining = bytearray(data := text.encode())
        for start, end in reversed(spans):
            del remaining[start:end]
        expected.append(
            (
                doc_id,
                len(data),
                len(data) - len(remaining),
                len(spans),
                hashlib.sha256(remaining).hexdigest(),
            )
        )

    assert to_sorted_tuples(
        jobs.repeated_passages(spark, small_dir).collect()
    ) == to_sorted_tuples(expected)
