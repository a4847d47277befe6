"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from haulsight.llm import jobs
from haulsight.llm.buckets import BlockLayout
from haulsight.llm.components import connected_components
from haulsight.llm.minhash import SIGNATURE_DTYPE, MinHash, signature
from haulsight.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from tests.llm import brute_force
from tests.llm.building import (
    documents,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
    with_conflicting_columns,
    words,
)

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def apply_random_edits(text_words, seed, n_edits):
    rng = random.Random(seed)
    text_words = list(text_words)
    for i in rng.sample(range(len(text_words)), n_edits):
        text_words[i] = f"edit{rng.random()}"
    return text_words


def make_number_sequence_text(start, stop):
    return " ".join(map(str, range(start, stop)))


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (7, 7),
        (500, 500),
        (501, None),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)] * 2

    actual = dict(
        connected_components(
            spark.createDataFrame(edges, "one long, other long")
        ).collect()
    )

    valid_edges = [edge for edge in edges if None not in edge and edge[0] != edge[1]]
    expected = {node: node for edge in valid_edges for node in edge}
    for src, dst in valid_edges * len(expected):
        expected[src] = expected[dst] = min(expected[src], expected[dst])
    assert actual == expected


def test_signature_match_rate_estimates_jaccard_similarity():
    minhash = MinHash(shingle_words=1)

    def compute_signature(start, stop):
        signature_bytes = signature(
            minhash.shingles(make_number_sequence_text(start, stop).encode()),
            minhash.hash_functions(),
        )
        return np.frombuffer(signature_bytes, SIGNATURE_DTYPE)

    match_rates = [
        np.mean(compute_signature(i, i + 360) == compute_signature(i + 40, i + 400))
        for i in range(0, 120_000, 400)
    ]

    assert np.mean(match_rates) == pytest.approx(0.8, abs=0.006)
    assert np.std(match_rates) == pytest.approx(
        (0.8 * 0.2 / minhash.hashes) ** 0.5, rel=0.2
    )
    assert min(match_rates) * minhash.hashes >= minhash.min_agreement()


def test_edge_case_rows_and_similarity_threshold_boundary(spark):
    at_threshold = [make_number_sequence_text(0, 102), make_number_sequence_text(0, 87)]
    below_threshold = [
        make_number_sequence_text(200, 302),
        make_number_sequence_text(200, 286),
    ]
    short_texts = ["Two words", "two\n WORDS", "words two", "É", "é"]
    long_variant = " ".join(apply_random_edits(words("long", 70_000), 1, 500))
    rows = [
        *enumerate([*at_threshold, *below_threshold, *short_texts, long_variant]),
        *make_edge_case_rows(),
    ]

    actual = (
        mark_near_duplicates(
            with_conflicting_columns(documents(spark, rows)), MinHash(3, 85)
        )
        .select(RESULT_COLUMNS)
        .collect()
    )

    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force.find_near_duplicate_groups(rows, 3, 85)
    )
    assert {(1, 85, 0, False), (3, 84, 3, True)} <= set(actual)


def test_finds_all_near_duplicates_in_oversized_buckets(spark, without_broadcasts):
    """Buckets span several tiles and hold variants near the threshold, some similar only to other variants."""
    original = words("original", 150)
    variants = [apply_random_edits(original, seed, seed % 8) for seed in range(70)]
    variants += [
        apply_random_edits(variant, -seed, 1 + seed % 5)
        for seed, variant in enumerate(variants[:50], 1)
    ]
    texts = [
        *map(" ".join, variants),
        *(f"{generate_text('shared', 80)} {generate_text(n, n)}" for n in range(30)),
    ]
    rows = list(enumerate(random.Random(0).sample(texts, len(texts))))

    actual = (
        mark_near_duplicates(
            documents(spark, rows), MinHash(3, 85), block_weight=12_000
        )
        .select(RESULT_COLUMNS)
        .collect()
    )

    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force.find_near_duplicate_groups(rows, 3, 85)
    )


def texts_sharing_a_passage():
    """Generate texts dominated by a shared passage. A few also have overlapping suffixes and form a near-duplicate chain."""
    suffixes = [make_number_sequence_text(100 * n, 100 * n + 60) for n in range(300)]
    suffixes += [
        make_number_sequence_text(-shift - 60, -shift) for shift in range(0, 200, 20)
    ]
    return [f"{generate_text('passage', 240)} {suffix}" for suffix in suffixes]


def texts_without_a_centre():
    """Generate variants of a base text that is not itself included, each edited at two of twelve positions.

    Two variants are near-duplicates only if they share an edited position.
    """
    rng, texts = random.Random(0), []
    for i in range(300):
        edit_positions = rng.sample(range(5, 125, 10), 2)
        texts.append(
            " ".join(
                f"own{i}" if position in edit_positions else str(position)
                for position in range(130)
            )
        )
    return texts


@pytest.mark.parametrize(
    "make_texts", [texts_sharing_a_passage, texts_without_a_centre]
)
def test_oversized_bucket_avoids_all_pairs_block_comparison(
    spark, monkeypatch, make_texts
):
    rows = list(enumerate(make_texts()))
    recorded_sizes = []
    original_all_tiles = BlockLayout.all_tiles
    monkeypatch.setattr(
        BlockLayout,
        "all_tiles",
        lambda layout: recorded_sizes.append(layout.crowd)
        or original_all_tiles(layout),
    )

    actual = (
        mark_near_duplicates(documents(spark, rows), MinHash(3, 85), block_weight=8_000)
        .select(RESULT_COLUMNS)
        .collect()
    )

    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force.find_near_duplicate_groups(rows, 3, 85)
    )
    assert recorded_sizes == [0] and not all(row.kept for row in actual)


def test_deduplication_keeps_one_original_row_per_group(spark):
    text_words = words(1, 200)
    rows = (
        [(2, " ".join(text_words))] * 2
        + [(n, " ".join(apply_random_edits(text_words, n, 1))) for n in (None, 3)]
        + [(4, None), (5, " ")]
    )
    docs = with_conflicting_columns(documents(spark, rows))

    deduplicated = drop_near_duplicates(docs).collect()

    assert sorted(row.doc_id for row in deduplicated) == [2, 4, 5]
    assert set(deduplicated) <= set(docs.collect())


def test_empty_input(spark):
    assert mark_near_duplicates(documents(spark, [])).collect() == []


def test_near_duplicates_job(spark, small_dir, small_rows):
    actual = jobs.near_duplicates(spark, small_dir).collect()

    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force.find_near_duplicate_groups(small_rows, 3, 85)
    )
