"""Row numbers, running totals and lead values over groups too large for one task.

A window function sorts each group in a single task. These operators instead range-partition by the group keys
and sort order, splitting a large group into consecutive slices. They apply the window within each slice, then
use one summary row per slice to carry results across partition boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulsight.operators.joins import Lookup, lookup
from haulsight.runtime import checkpoint

MAX_ROWS_PER_WINDOW = 20_000


def _scan_with_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    totals: Mapping[str, Column],
    following: Mapping[str, Column],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns(
        {name: F.sum(value).over(running_window) for name, value in totals.items()}
        | {name: F.lead(value).over(window) for name, value in following.items()}
    )


def _scan_by_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    totals: Mapping[str, Column],
    following: Mapping[str, Column],
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to give both downstream plans the same partitioning.
    slices = checkpoint(
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    slice_keys = [*keys, "_slice"]
    summaries = slices.groupBy(*slice_keys).agg(
        *(F.sum(value).alias(name) for name, value in totals.items()),
        *(F.min_by(value, "_place").alias(name) for name, value in following.items()),
    )
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover = summaries.select(
        *slice_keys,
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"_carried_{name}"
            )
            for name in totals
        ),
        *(
            F.lead(name).over(slice_window).alias(f"_carried_{name}")
            for name in following
        ),
    )

    row_id = F.col("_place")
    slice_results = _scan_with_window(
        slices, slice_keys, [row_id], totals, {**following, "_next_place": row_id}
    )
    is_last_in_slice = F.isnull("_next_place")
    return lookup(slice_results, carryover, slice_keys).select(
        *df.columns,
        *((F.col(name) + F.col(f"_carried_{name}")).alias(name) for name in totals),
        *(
            F.when(is_last_in_slice, F.col(f"_carried_{name}"))
            .otherwise(F.col(name))
            .alias(name)
            for name in following
        ),
    )


def find_large_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int = MAX_ROWS_PER_WINDOW
) -> Lookup:
    """Return a `Lookup` of the keys with more than `max_rows` rows, for use with `scan_in_order`."""
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    return Lookup(
        group_sizes.filter(F.col("_rows") > max_rows).drop("_rows"),
        keys,
        groups=F.count("*"),
    )


def scan_in_order(
    df: DataFrame,
    order: Sequence[Column],
    keys: Sequence[str] = (),
    totals: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    large_groups: Lookup | None = None,
) -> DataFrame:
    """Add running `totals` of non-null values and lead values of the `following` expressions within each group.

    By default all groups are range-partitioned, which suits low-cardinality keys. For high-cardinality keys,
    pass `large_groups` to range-partition only those and use a regular window for the rest.
    """
    scan_args = (keys, order, totals or {}, following or {})
    if large_groups is None:
        return _scan_by_slices(df, *scan_args)
    if not large_groups.measures["groups"]:
        return _scan_with_window(df, *scan_args)
    small_group_results = _scan_with_window(
        large_groups.join(df, "left_anti"), *scan_args
    )
    return small_group_results.unionByName(
        _scan_by_slices(large_groups.join(df, "left_semi"), *scan_args)
    )


def with_position(
    df: DataFrame, order: Sequence[Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Add `position`, a consecutive 1-based row number within each group. Intended for low-cardinality keys."""
    return scan_in_order(df, order, keys, totals={"position": F.lit(1)})


def with_rank(df: DataFrame, metric: str, rank_col: str) -> DataFrame:
    """Add `rank_col`, the SQL `RANK` by descending `metric`. Rows with a null metric get a null rank."""
    df = checkpoint(df)
    tie_counts = (
        df.filter(F.isnotnull(metric)).groupBy(metric).agg(F.count("*").alias("_tied"))
    )
    cumulative = scan_in_order(
        tie_counts, [F.desc(metric)], totals={"_through": F.col("_tied")}
    )
    return lookup(
        df,
        cumulative.select(
            metric, (F.col("_through") - F.col("_tied") + 1).alias(rank_col)
        ),
        [metric],
    )
