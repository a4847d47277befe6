"""Test the generic operators against plain Python, lowering size thresholds to exercise the large-data code paths."""

import math
from collections import defaultdict
from datetime import date
from itertools import accumulate
from random import Random
from statistics import median

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from haulsight.operators import joins, medians, ordering, selection
from haulsight.operators.columns import normalize_dates, update_where
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_tuples

DISTRIBUTIONS = {
    "wide": lambda rng: rng.lognormvariate(8, 2),
    "within one bucket": lambda rng: 1_000 + rng.random() * 1e-6,
    "signed": lambda rng: rng.gauss(0, 1e-3),
    "two far clumps": lambda rng: rng.choice([1.0, 1e12]),
    "constant": lambda rng: 7.0,
    None: lambda rng: rng.choice([None, math.nan, -math.inf, 0.0, -0.0, 3.0, 4.0]),
}


def group_values_by_key(rows: list[tuple]) -> dict[object, list]:
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    return groups


def settled(values: list) -> list[float]:
    return [value for value in values if value is not None and not math.isnan(value)]


@pytest.mark.parametrize("values_per_task", [medians.MAX_VALUES_PER_TASK, 20])
def test_exact_medians(spark, monkeypatch, values_per_task):
    monkeypatch.setattr(medians, "MAX_VALUES_PER_TASK", values_per_task)
    rng = Random(5)
    rows = [
        (name, sampler(rng))
        for size, (name, sampler) in enumerate(DISTRIBUTIONS.items(), 400)
        for _ in range(size)
    ]
    rows += [("split evenly", value) for value in (1.0, 2.0, 500.0, 900.0)]

    histogram = medians.exact_tally(
        make_df(spark, rows, "name string, x double"), F.col("x"), ["name"]
    )

    expected = [
        (name, len(settled(values)), median(settled(values)))
        for name, values in group_values_by_key(rows).items()
    ]
    assert set(
        collect_tuples(histogram.group_medians(), "name", "settled_rows", "median")
    ) == set(expected)
    assert histogram.pooled_median() == median(settled([value for _, value in rows]))


@pytest.mark.parametrize("replacement", [-5.0, 480.5, 1e9])
def test_pooled_median_is_exact_for_any_imputed_value(spark, replacement):
    values = [float(n) for n in range(1_000)]
    histogram = medians.exact_tally(
        make_df(spark, [(x,) for x in values + [math.nan] * 301], "x double"),
        F.col("x"),
    )

    actual = histogram.pooled_median(
        make_df(spark, [(replacement, 301)], "value double, rows long"), entries=1
    )

    assert actual == median(values + [replacement] * 301)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.usefixtures("without_broadcasts")
def test_lookup_without_broadcast_preserves_rows(spark, how):
    facts = [
        (key, n)
        for n, key in enumerate(
            ["hot"] * 90 + [None] * 60 + ["unlisted"] * 60 + list("abcdef")
        )
    ]
    lookup_table = {"hot": 1, None: 2, "a": 3, "z": 4}

    joined_df = joins.lookup(
        make_df(spark, facts, "key string, n int"),
        make_df(spark, list(lookup_table.items()), "key string, v int"),
        ["key"],
        how,
    )

    expected_facts = [
        row
        for row in facts
        if how == "left" or (row[0] in lookup_table) == (how != "left_anti")
    ]
    assert_same_rows(
        joined_df,
        [
            (*row, lookup_table.get(row[0])) if how in ("left", "inner") else row
            for row in expected_facts
        ],
    )


def test_salted_join_returns_each_pair_once(spark):
    left = [(key, n) for n, key in enumerate("a" * 23 + "b" * 2 + "c" * 9 + "d")]
    right = [(key, n) for n, key in enumerate("a" * 11 + "b" * 17 + "de")]

    joined_df = joins.salted_join(
        make_df(spark, left, "k string, l int"),
        make_df(spark, right, "k string, r int"),
        ["k"],
        4,
    )

    assert_same_rows(
        joined_df,
        [
            (left_key, a, b)
            for left_key, a in left
            for right_key, b in right
            if left_key == right_key
        ],
    )


@pytest.mark.parametrize("max_rows", [None, 30, 10_000])
def test_running_totals_and_lead_values_carry_across_slices(spark, max_rows):
    rng = Random(3)
    rows = [
        (rng.choice(["hot"] * 8 + ["cold", None, None]), n)
        for n in rng.sample(range(10_000), 300)
    ]
    df = make_df(spark, rows, "key string, n int")
    large_groups = max_rows and ordering.find_large_groups(df, ["key"], max_rows)

    result_df = ordering.scan_in_order(
        df,
        [F.col("n")],
        ["key"],
        {"total": F.col("n")},
        {"next": F.col("n")},
        large_groups,
    )

    groups = {key: sorted(values) for key, values in group_values_by_key(rows).items()}
    expected = [
        (key, *row)
        for key, values in groups.items()
        for row in zip(values, accumulate(values), [*values[1:], None])
    ]
    assert_same_rows(result_df, expected)


def test_with_rank_ranks_ties_equally_and_skips_nulls(spark):
    ranked_df = ordering.with_rank(
        make_df(spark, [(5,), (9,), (9,), (None,), (1,)], "score int"), "score", "rank"
    )

    assert_same_rows(ranked_df, [(9, 1), (9, 1), (5, 3), (1, 4), (None, None)])


def test_top_k_distinct_ignores_duplicates(spark):
    rows = [("copied", 99)] * 500 + [(f"k{n:02}", n // 10) for n in range(50)]

    top_df = selection.top_k_distinct(
        make_df(spark, rows, "key string, score int"), "score", "key", 3
    )

    assert collect_tuples(top_df) == [("copied", 99, 1), ("k40", 4, 2), ("k41", 4, 3)]


def test_update_where_uses_original_values_and_skips_null_conditions(spark):
    df = make_df(spark, [(1, 2), (None, 3), (0, 4)], "a int, b int")

    swapped_df = update_where(df, F.col("a") > 0, {"a": F.col("b"), "b": F.col("a")})

    assert_same_rows(swapped_df, [(2, 1), (None, 3), (0, 4)])


def test_normalize_dates_truncates_timestamps_and_rejects_invalid_strings(spark):
    def collect_normalized(*values):
        return collect_tuples(
            normalize_dates(
                make_df(spark, [(value,) for value in values], "day string"), ["day"]
            )
        )

    assert collect_normalized("2026-01-02 23:59:00", None) == [
        (date(2026, 1, 2),),
        (None,),
    ]
    with pytest.raises(SparkRuntimeException, match="day is not a date: soon"):
        collect_normalized("soon")
