"""Distributed per-group and global medians for groups of any size.

Spark's built-in `median` collects every distinct value of a group in one task. Only values near the median
are needed, along with row counts on either side. The first scan builds a histogram to locate the range
containing the median, and the second counts the values in that range. Both use map-side aggregation, so the
input is never shuffled. The result is a `Tally`: a small weighted table with the same medians as the input.
Any number of columns, each with its own grouping keys, can share the two scans.

Null marks a missing value. NaN marks an unresolved value whose replacement is not yet known (`unsettled` in
column and method names). Both are counted but excluded from medians.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf, nan
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulsight.functions.logic import any_of
from haulsight.functions.records import make_struct
from haulsight.operators.joins import Lookup
from haulsight.runtime import (
    SKETCH_SETTINGS,
    checkpoint,
    checkpoint_and_measure,
    default_settings,
)

MAX_VALUES_PER_TASK = 500_000
# Buckets start about 3% wide and become `REFINEMENT_FACTOR` times narrower with each refinement pass.
INITIAL_RESOLUTION = 32.0
REFINEMENT_FACTOR = 256
# The rank error of an approximate tally is at most 1/2,000 + 1/4,000 of a group's rows (under 0.1%).
SKETCH_POINTS = 2_000
SKETCH_ACCURACY = 4_000
SKETCHES_PER_MERGE = 500

# Sentinel value used in a tally for each category of rows outside a group's median range.
_SENTINEL_VALUES = {"_below": -inf, "_above": inf, "_unsettled": nan, "_missing": None}


class Measure(NamedTuple):
    """A `value` expression whose median is computed globally and grouped by `keys`."""

    value: Column
    keys: Sequence[str] = ()


def _count_rows_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("rows")).otherwise(0))


def _is_resolved(column: str) -> Column:
    return F.isnotnull(column) & ~F.isnan(column)


def _with_global_group(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each row once for its own group, if any, and once with null keys for the global `_pooled` group."""
    pooled_flag = F.explode(F.lit([False, True] if keys else [True])).alias("_pooled")
    return table.select("*", pooled_flag).withColumns(
        {key: F.when(~F.col("_pooled"), F.col(key)) for key in keys}
    )


def _unpivot_measures(
    rows: DataFrame, measures: Sequence[Measure]
) -> tuple[DataFrame, list[str]]:
    """Unpivot to one row per input row and `_measure`, returning the result and the keys of all measures.

    Each row holds its measure's `value`, with null for keys that the measure does not group by.
    """
    keys = list(dict.fromkeys(key for measure in measures for key in measure.keys))
    index = F.col("_measure")
    indexed = list(enumerate(measures))
    key_cols = (
        F.when(index.isin([i for i, m in indexed if key in m.keys]), F.col(key)).alias(
            key
        )
        for key in keys
    )
    value = F.coalesce(
        *(F.when(index == i, measure.value.cast("double")) for i, measure in indexed)
    )
    exploded = rows.withColumn(
        "_measure",
        F.explode(F.lit(list(range(len(measures))))) if measures[1:] else F.lit(0),
    )
    return exploded.select("_measure", *key_cols, value.alias("value")), keys


def _histogram(table: DataFrame, keys: Sequence[str], resolution: float) -> DataFrame:
    """Build a histogram with log-scale buckets, which preserve order and do not require a known value range."""
    bucket = F.rint(F.signum("value") * F.log1p(F.abs("value")) * resolution)
    return table.groupBy(*keys, bucket.alias("_bucket")).agg(
        F.sum("rows").alias("rows"),
        F.count("*").alias("_entries"),
        F.min("value").alias("_low"),
        F.max("value").alias("_high"),
    )


def _find_median_ranges(
    histogram: DataFrame, keys: Sequence[str], allow_for_unsettled: bool = False
) -> DataFrame:
    """Return the `_low` to `_high` range containing each group's median, with counts of the rows outside it."""
    running_window = Window.partitionBy(*keys).orderBy("_bucket")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    resolved_count = _count_rows_where(_is_resolved("_bucket"))
    cumulative_count = resolved_count.over(running_window)
    median_rank = resolved_count.over(group_window) / 2
    # Each unresolved value shifts the median by half a rank, regardless of its replacement.
    rank_margin = (
        _count_rows_where(F.isnan("_bucket")).over(group_window) / 2
        if allow_for_unsettled
        else 0
    )
    kind = (
        F.when(F.isnull("_bucket"), "_missing")
        .when(F.isnan("_bucket"), "_unsettled")
        .when(cumulative_count < median_rank - rank_margin, "_below")
        .when(cumulative_count - F.col("rows") > median_rank + rank_margin, "_above")
    )
    in_median_range = F.isnull("_kind")
    return (
        histogram.withColumn("_kind", kind)
        .groupBy(*keys)
        .agg(
            F.min(F.when(in_median_range, F.col("_low"))).alias("_low"),
            F.max(F.when(in_median_range, F.col("_high"))).alias("_high"),
            F.sum(F.when(in_median_range, F.col("_entries"))).alias("_entries"),
            *(
                _count_rows_where(F.col("_kind") == name).alias(name)
                for name in _SENTINEL_VALUES
            ),
        )
    )


@dataclass(frozen=True)
class Tally:
    """A checkpointed frequency `table` of group `keys`, a `value` and the number of `rows` it represents.

    `largest` is an approximate upper bound on the number of entries per group.
    """

    table: DataFrame
    keys: Sequence[str]
    largest: int

    @classmethod
    def around(cls, ranges: Lookup, table: DataFrame) -> "Tally":
        """Build a tally of the values within each group's median range, using sentinel values for the rest."""
        in_range = ranges.join(table).filter(
            F.col("value").between(F.col("_low"), F.col("_high"))
        )
        aggregated = in_range.groupBy(*ranges.keys, "value").agg(
            F.sum("rows").alias("rows")
        )
        counts, metrics = checkpoint_and_measure(aggregated, entries=F.count("*"))
        sentinels = F.array(
            *(
                make_struct(value=value, rows=F.col(name))
                for name, value in _SENTINEL_VALUES.items()
            )
        )
        out_of_range = ranges.table.select(*ranges.keys, F.inline(sentinels))
        return cls(
            counts.unionByName(out_of_range),
            ranges.keys,
            min(metrics["entries"], ranges.measures["largest"] or 0),
        )

    def _medians(self) -> DataFrame:
        tally, resolution = self, INITIAL_RESOLUTION
        while tally.largest > MAX_VALUES_PER_TASK:
            resolution *= REFINEMENT_FACTOR
            ranges = _find_median_ranges(
                _histogram(tally.table, self.keys, resolution), self.keys
            )
            tally = Tally.around(
                Lookup(ranges, self.keys, largest=F.max("_entries")), tally.table
            )
        return tally.table.groupBy(*self.keys).agg(
            _count_rows_where(_is_resolved("value")).alias("settled_rows"),
            _count_rows_where(F.isnan("value")).alias("unsettled_rows"),
            _count_rows_where(F.isnull("value")).alias("missing_rows"),
            F.percentile(
                F.when(_is_resolved("value"), F.col("value")), 0.5, F.col("rows")
            ).alias("median"),
        )

    def group_medians(self) -> DataFrame:
        """Return `settled_rows`, `unsettled_rows`, `missing_rows` and `median` for each group.

        For an even number of values, the median is the mean of the middle two.
        """
        return (
            Tally(self.group_entries(), self.keys, self.largest)
            ._medians()
            .drop("_pooled")
        )

    def group_entries(self) -> DataFrame:
        """Return the per-group entries. Their `rows` sum to each group's row count, including nulls and NaNs."""
        return self.table.filter(~F.col("_pooled"))

    def unsettled(self) -> DataFrame:
        """Return the entries representing each group's unresolved (NaN) values."""
        return self.group_entries().filter(F.isnan("value"))

    def pooled_median(
        self, replacements: DataFrame | None = None, entries: int = 0
    ) -> float | None:
        """Return the global median across all groups, or None if there are no values.

        `replacements` is a table of `value` and `rows` to substitute for the unresolved values, and `entries`
        is its row count.
        """
        pooled = self.table.filter("_pooled").select("_pooled", "value", "rows")
        if replacements is not None:
            pooled = pooled.union(replacements.select(F.lit(True), "value", "rows"))
        result = (
            Tally(pooled, ["_pooled"], self.largest + entries)
            ._medians()
            .select("median")
            .collect()
        )
        return result[0]["median"] if result else None


def _compute_tallies(
    table: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> list[Tally]:
    """Aggregate a `table` of `_measure`, `keys`, `value` and `rows` into one tally per measure in two scans."""
    is_pooled = F.col("_pooled")
    group_keys = ["_measure", *keys, "_pooled"]
    measure_filters = [F.col("_measure") == i for i in range(len(measures))]
    histogram = (
        _with_global_group(_histogram(table, group_keys[:-1], INITIAL_RESOLUTION), keys)
        .groupBy(*group_keys, "_bucket")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("_entries").alias("_entries"),
            F.min("_low").alias("_low"),
            F.max("_high").alias("_high"),
        )
    )
    global_ranges = F.array(
        *(
            F.max(F.when(is_pooled & cond, F.struct("_low", "_high")))
            for cond in measure_filters
        )
    )
    ranges = _find_median_ranges(histogram, group_keys, allow_for_unsettled=True)
    range_lookup = Lookup(
        ranges, group_keys, largest=F.max("_entries"), pools=global_ranges
    )
    bounds = (
        global_range or (None, None) for global_range in range_lookup.measures["pools"]
    )
    in_global_range = any_of(
        cond & F.col("value").between(*limits)
        for cond, limits in zip(measure_filters, bounds)
    )
    combined = Tally.around(
        range_lookup,
        _with_global_group(table, keys).filter(~is_pooled | in_global_range),
    )

    def extract_tally(cond: Column, measure: Measure) -> Tally:
        measure_keys = [*measure.keys, "_pooled"]
        return Tally(
            combined.table.filter(cond).select(*measure_keys, "value", "rows"),
            measure_keys,
            combined.largest,
        )

    return list(map(extract_tally, measure_filters, measures))


def exact_tallies(rows: DataFrame, measures: Sequence[Measure]) -> list[Tally]:
    """Return one tally per measure that preserves its exact medians. All measures share two scans of `rows`."""
    table, keys = _unpivot_measures(rows, measures)
    return _compute_tallies(table.withColumn("rows", F.lit(1)), keys, measures)


def exact_tally(rows: DataFrame, value: Column, keys: Sequence[str] = ()) -> Tally:
    """Return the exact tally for a single measure. See `exact_tallies`."""
    return exact_tallies(rows, [Measure(value, keys)])[0]


def build_quantile_sketch(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize `table` as a checkpointed table of `keys`, `value` and `rows` with quantile rank error under 0.1%.

    Each group is split into `SKETCH_POINTS` equal-frequency bins, and a quantile sketch estimates the lowest
    value in each bin. Groups with at most that many rows are reproduced exactly. Groups spanning more than
    `SKETCHES_PER_MERGE` input partitions are sketched in parts, so no task merges more than that many sketches.
    """
    quantiles = F.expr(
        f"array({', '.join(f'{(i + 1e-6) / SKETCH_POINTS}D' for i in range(SKETCH_POINTS))})"
    )
    is_resolved = _is_resolved("value")
    sketch = F.percentile_approx(
        F.when(is_resolved, F.col("value")), quantiles, SKETCH_ACCURACY
    )
    bins = (
        table.withColumn("_part", F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE))
        .groupBy(
            *keys,
            "_part",
            F.when(is_resolved, 0.0).otherwise(F.col("value")).alias("_kind"),
        )
        .agg(F.count("*").alias("_rows"), sketch.alias("_starts"))
        .select(
            *keys,
            "_kind",
            "_rows",
            F.posexplode_outer("_starts").alias("_run", "_start"),
        )
    )
    start_rank, end_rank = (
        F.floor((F.col("_run") + offset) * F.col("_rows") / SKETCH_POINTS)
        for offset in (0, 1)
    )
    entries = bins.select(
        *keys,
        F.coalesce("_start", "_kind").alias("value"),
        F.coalesce(end_rank - start_rank, "_rows").alias("rows"),
    )
    with default_settings(table.sparkSession, SKETCH_SETTINGS):
        return checkpoint(entries.filter("rows > 0"))


def approximate_tallies(rows: DataFrame, measures: Sequence[Measure]) -> list[Tally]:
    """Return one tally per measure with median rank error under 0.1%. All measures share one scan of `rows`."""
    table, keys = _unpivot_measures(rows, measures)
    return _compute_tallies(
        build_quantile_sketch(table, ["_measure", *keys]), keys, measures
    )
