"""Row selection and deduplication for tables and reports, with deterministic tie-breaking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulsight.functions.logic import null_as_false
from haulsight.functions.records import make_struct
from haulsight.operators.joins import find_hot_keys, join_on


def ascending_order(*labels: str) -> list[Column]:
    """Return sort expressions for `labels` in ascending code-point order, nulls last."""
    return [F.asc_nulls_last(label) for label in labels]


def descending_metric_order(metric: str, labels: Sequence[str]) -> list[Column]:
    """Return the standard report sort order: `metric` descending, nulls last, ties broken by `labels`."""
    return [F.desc_nulls_last(metric), *ascending_order(*labels)]


def sort_limit(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the first `k` rows by `order` with their `position`. Each task keeps `k` rows, avoiding a full sort."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn("position", F.row_number().over(Window.orderBy(*order)))
    )


def top_k_distinct(df: DataFrame, metric: str, key: str, k: int) -> DataFrame:
    """Return the top `k` distinct rows by a discrete `metric`. Rows sharing a `key` must be exact duplicates.

    Deduplicating first would shuffle the whole table. Each distinct pair of metric value and key hash bucket
    implies at least one distinct row, so the k-th highest pair gives a lower bound on the metric of the top `k`.
    Rows below that bound are filtered out before deduplicating and applying `sort_limit`.
    """
    metric_buckets = df.select(metric, F.pmod(F.xxhash64(key), F.lit(k))).distinct()
    top_buckets = metric_buckets.orderBy(F.desc_nulls_last(metric)).limit(k)
    lower_bound = top_buckets.agg(F.when(F.count(metric) == k, F.min(metric))).scalar()
    candidates = df.filter(~null_as_false(F.col(metric) < lower_bound)).distinct()
    return sort_limit(candidates, descending_metric_order(metric, [key]), k)


def deduplicate_and_range_partition(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct rows of `df`, range-partitioned and sorted by `keys`, using one full shuffle.

    Duplicates land in the same partition and are adjacent after sorting. Hot keys would skew their partition,
    so their rows are deduplicated beforehand with map-side aggregation.
    """
    if (hot_keys := find_hot_keys(df, keys)) is not None:
        hot_rows, other_rows = (
            join_on(df, F.broadcast(hot_keys), keys, how)
            for how in ("left_semi", "left_anti")
        )
        df = other_rows.union(hot_rows.distinct())
    # Adding zero normalizes -0.0 to 0.0, so the result does not depend on which duplicate is kept.
    normalized_doubles = {
        name: F.col(name) + 0.0 for name, dtype in df.dtypes if dtype == "double"
    }
    window = Window.partitionBy(*keys, *df.drop(*keys).columns).orderBy(*keys)
    ranked = (
        df.withColumns(normalized_doubles)
        .repartitionByRange(*keys)
        .withColumn("_copy", F.row_number().over(window))
    )
    return ranked.filter(F.col("_copy") == 1).drop("_copy")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by `version_cols`, using map-side aggregation before the shuffle."""
    payload = F.struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(
        F.max_by(payload, F.struct(*version_cols)).alias("_newest")
    )
    return latest.select(
        *(name if name in keys else f"_newest.{name}" for name in df.columns)
    )


def _ranking_sort_key(metric: str, labels: Sequence[str]) -> Column:
    """Build a struct sort key that matches `descending_metric_order` for non-null metrics."""
    return F.struct(
        -F.col(metric),
        *(field for label in labels for field in (F.isnull(label), F.col(label))),
    )


def best_and_worst(
    report: DataFrame, metric: str, labels: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return the first and last rows by `descending_metric_order`, with `role` set to `highest` and `lowest`.

    Rows with a null metric are ignored. If `within` is given, two rows are returned per group.
    """
    row = F.struct(*report.columns)
    sort_key = _ranking_sort_key(metric, labels)
    return (
        report.filter(F.isnotnull(metric))
        .groupBy(*within)
        .agg(
            F.min_by(row, sort_key).alias("highest"),
            F.max_by(row, sort_key).alias("lowest"),
        )
        .unpivot([], ["highest", "lowest"], "role", "_row")
        .filter(F.isnotnull("_row"))
        .select("role", "_row.*")
    )


def peak_row(report: DataFrame, metric: str, labels: Sequence[str]) -> DataFrame:
    """Return the row with the highest non-null `metric`, breaking ties by `labels`."""
    return (
        report.filter(F.isnotnull(metric))
        .orderBy(*descending_metric_order(metric, labels))
        .limit(1)
    )


def reorder_categories(
    report: DataFrame, column: str, categories: Sequence[str]
) -> DataFrame:
    """Return one row per entry in `categories`, in that order and with its `position`.

    Unlisted categories are dropped, and categories missing from `report` get null values.
    """
    structs = (
        make_struct(category=name, position=position)
        for position, name in enumerate(categories, start=1)
    )
    positions = report.sparkSession.tvf.inline(F.array(*structs)).toDF(
        column, "position"
    )
    return positions.join(
        report.filter(F.col(column).isin(*categories)), column, "left"
    ).orderBy("position")
