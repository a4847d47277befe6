"""Tests for exact deduplication against a reference that groups by the full text."""

import hashlib

import pytest

from haulsight.llm import exact_dedup, jobs
from haulsight.llm.exact_dedup import Fingerprints, drop_copies, mark_copies
from tests.llm import brute_force
from tests.llm.building import (
    documents,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
    with_conflicting_columns,
)

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]
LONG_TEXT = generate_text("long", 70_000)
ROWS = [
    *enumerate(
        [
            "Same",
            "sAME",
            "same ",
            "É",
            "é",
            "\0",
            "\0\0",
            LONG_TEXT.upper(),
            LONG_TEXT[:-1] + "?",
        ]
    ),
    *make_edge_case_rows(),
]


def test_marks_duplicates_in_edge_case_rows(spark):
    result_df = mark_copies(with_conflicting_columns(documents(spark, ROWS)))

    assert to_sorted_tuples(
        result_df.select(RESULT_COLUMNS).collect()
    ) == to_sorted_tuples(brute_force.copies(ROWS))


def test_fingerprints_are_independent_of_chunking(spark):
    rows = [
        (1, generate_text(1, 200)),
        (1, generate_text(1, 200)),
        (2, "Ab"),
        (3, None),
    ]
    hasher = Fingerprints(chunk_bytes=7)

    actual = (
        hasher.of(documents(spark, rows))
        .select("doc.id", "fingerprint", "n_bytes", "rows")
        .collect()
    )

    def compute_fingerprint_and_size(text):
        data = brute_force.utf8(text).lower()
        terms = (
            byte * pow(hasher.base, i, hasher.modulus) for i, byte in enumerate(data)
        )
        return sum(terms) % hasher.modulus, len(data)

    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (row[0], *compute_fingerprint_and_size(row[1]), rows.count(row))
        for row in set(rows)
    )


def test_fingerprint_collisions_do_not_merge_distinct_texts(spark):
    """With a base of 1, all anagrams collide."""
    rows = list(enumerate(["abcdef", "abcdfe", "ABCDEF", "bacdef", "abcdfe", "other"]))

    result_df = mark_copies(documents(spark, rows), Fingerprints(chunk_bytes=4, base=1))

    assert to_sorted_tuples(
        result_df.select(RESULT_COLUMNS).collect()
    ) == to_sorted_tuples(brute_force.copies(rows))


def test_salting_hot_key_does_not_split_duplicate_group(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "COMPARED_BYTES_PER_KEY", 500)
    rows = [(i, generate_text(i if i % 3 else "hot", 30)) for i in range(150)]

    result_df = mark_copies(documents(spark, rows), Fingerprints(chunk_bytes=64))

    assert to_sorted_tuples(
        result_df.select(RESULT_COLUMNS).collect()
    ) == to_sorted_tuples(brute_force.copies(rows))


def test_case_sensitive_deduplication(spark):
    deduplicated = drop_copies(
        documents(spark, enumerate(["a", "A", "a"])), Fingerprints(ignore_case=False)
    )

    assert sorted(row.doc_id for row in deduplicated.collect()) == [1, 2]


def test_deduplication_keeps_one_original_row_per_text(spark):
    docs = with_conflicting_columns(documents(spark, ROWS))

    deduplicated = drop_copies(docs).collect()

    assert set(deduplicated) <= set(docs.collect())
    assert sorted(brute_force.utf8(row.text).lower() for row in deduplicated) == sorted(
        {brute_force.utf8(text).lower() for _, text in ROWS}
    )
    assert {row.doc_id for row in deduplicated} == {
        keep_id for _, keep_id, *_ in brute_force.copies(ROWS)
    }


@pytest.mark.parametrize("operator", [mark_copies, drop_copies])
def test_empty_input(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_exact_duplicates_job(spark, small_dir, small_rows):
    digests = {
        doc_id: hashlib.sha256(text.encode().lower()).hexdigest()
        for doc_id, text in small_rows
    }

    actual = jobs.exact_duplicates(spark, small_dir).collect()

    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (*row, digests[row[0]]) for row in brute_force.copies(small_rows)
    )
