"""Tests for the join and row selection helpers shared by the corpus operators."""

import pytest
from pyspark.sql import functions as F

from haulsight.llm.corpus import (
    annotate,
    doc_key,
    top_rows_by_weight,
    materialize_lookup,
    with_group_stats,
)
from tests.llm.building import documents, to_sorted_tuples


@pytest.mark.parametrize("hot_rows", [3, 90])
def test_group_stats_are_joined_with_and_without_skew(
    spark, without_broadcasts, hot_rows
):
    keys = ["hot"] * hot_rows + [None, None, "alone"]
    df = spark.createDataFrame(list(enumerate(keys)), "n long, key string").coalesce(2)

    actual = with_group_stats(
        df, ["key"], F.min("n").alias("first"), min_members=2, how="left"
    ).collect()

    expected_stats = {"hot": (hot_rows, 0), None: (2, hot_rows), "alone": (None, None)}
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (n, key, *expected_stats[key]) for n, key in enumerate(keys)
    )


@pytest.mark.parametrize(
    "max_rows, expected", [(0, []), (2, [50]), (3, [7, 7, 50]), (9, [1, 7, 7, 50])]
)
def test_top_rows_by_weight_respects_max_rows(spark, max_rows, expected):
    df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit([7, 50, 1, 7])).alias("weight")
    )

    assert (
        sorted(
            row.weight
            for row in top_rows_by_weight(df, F.col("weight"), max_rows).collect()
        )
        == expected
    )


def test_annotate_prunes_unused_text_column_before_shuffle(
    spark, without_broadcasts, capsys
):
    docs = documents(spark, [(1, "one"), (2, "two")])
    annotations = materialize_lookup(
        docs.select(doc_key(), F.length("text").alias("size")), "doc"
    )

    annotate(docs, annotations).select("doc_id", "size").explain("formatted")

    shuffles = [
        node for node in capsys.readouterr().out.split("\n\n") if ") Exchange" in node
    ]
    assert shuffles and not any("text#" in node for node in shuffles)
