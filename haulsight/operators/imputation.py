"""Single-column imputation and outlier replacement using statistics computed from the input."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import inf
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.functions.logic import all_not_null
from haulsight.operators.columns import update_where
from haulsight.operators.joins import Lookup
from haulsight.operators.medians import Measure, Tally, exact_tally
from haulsight.runtime import run_concurrently


def most_frequent(df: DataFrame, column: str, weight_col: str | None = None) -> Any:
    """Return the most frequent non-null value, optionally weighted by `weight_col`, or None if there is none.

    Ties resolve to the smallest value.
    """
    counts = (
        df.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(F.sum(weight_col or F.lit(1)).alias("_rows"))
    )
    mode_row = counts.orderBy(F.desc("_rows"), column).first()
    return mode_row[column] if mode_row else None


def null_if_above(column: str, upper: float) -> Column:
    """Return the column with values above `upper` set to null."""
    return F.when(F.col(column) <= upper, F.col(column))


@dataclass(frozen=True)
class GroupMedians:
    """Fitted per-group medians, with expressions for replacing outliers and imputing nulls.

    A value is valid (at most `upper`), extreme (an outlier above `upper`) or missing (null). For each group,
    `groups` holds the counts `valid_rows`, `extreme_rows` and `missing_rows`, and the `group_median` of the
    valid values. Groups without a median fall back to `overall`, the global median of valid values, except
    that all-null groups use `blank_group_fill`. Rows with a null key contribute to the global median but are
    never modified.

    Call `attach` on a DataFrame before applying the expressions to it.
    """

    KINDS: ClassVar = ("valid", "extreme", "missing")

    upper: float
    groups: Lookup
    overall: float | None
    blank_group_fill: float | None

    @staticmethod
    def measure(value: Column, upper: float, keys: Sequence[str]) -> Measure:
        """Build the `Measure` to tally, marking outliers as unresolved (NaN)."""
        return Measure(F.when(value > upper, float("nan")).otherwise(value), keys)

    @classmethod
    def store(cls, group_stats: DataFrame, keys: Sequence[str]) -> Lookup:
        """Checkpoint `group_stats` as a `Lookup` with counts of `groups`, groups `with_median` and total `rows`."""
        total_rows = F.sum(sum(F.col(f"{kind}_rows") for kind in cls.KINDS))
        return Lookup(
            group_stats,
            keys,
            groups=F.count("*"),
            with_median=F.count("group_median"),
            rows=total_rows,
        )

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        value: Column,
        upper: float,
        keys: Sequence[str],
        count_repaired: bool = True,
        tally: Tally | None = None,
    ) -> "GroupMedians":
        """Fit the group and global medians from a single `tally` of `measure`, computed from `df` if not provided.

        If `count_repaired` is set, `blank_group_fill` is the global median after outlier replacement.
        Otherwise it equals `overall`.
        """
        tally = tally or exact_tally(df, *cls.measure(value, upper, keys))

        def fit_groups() -> Lookup:
            renames = {
                "settled_rows": "valid_rows",
                "unsettled_rows": "extreme_rows",
                "median": "group_median",
            }
            return cls.store(
                tally.group_medians()
                .filter(all_not_null(*keys))
                .withColumnsRenamed(renames),
                keys,
            )

        groups, global_median = run_concurrently(
            df.sparkSession, [fit_groups, tally.pooled_median]
        )
        medians = cls(upper, groups, global_median, blank_group_fill=global_median)
        if (
            count_repaired
            and groups.measures["with_median"] < groups.measures["groups"]
        ):
            return replace(
                medians, blank_group_fill=medians._repaired_median(df, value, tally)
            )
        return medians

    def _repaired_median(
        self, df: DataFrame, value: Column, tally: Tally
    ) -> float | None:
        """Return the global median after applying `without_extremes`.

        Outliers with a null key are not replaced and only need to sort last, so they are treated as infinity.
        `df` is rescanned only in the rare case that the median falls among them.
        """
        replaced = self.groups.table.select(self.extreme_replacement(), "extreme_rows")
        unreplaced = (
            tally.unsettled()
            .filter(~all_not_null(*self.groups.keys))
            .select(F.lit(inf), "rows")
        )
        median = tally.pooled_median(
            replaced.union(unreplaced).toDF("value", "rows"),
            self.groups.measures["groups"],
        )
        if median == inf:
            return exact_tally(
                self.attach(df), self.without_extremes(value)
            ).pooled_median()
        return median

    def attach(self, df: DataFrame) -> DataFrame:
        """Left join the group statistics to `df`. They are null for groups not seen during fitting."""
        return self.groups.join(df)

    def extreme_replacement(self) -> Column:
        """Return the replacement for outliers: the group median, falling back to the global median."""
        return F.coalesce("group_median", F.lit(self.overall))

    def missing_replacement(self) -> Column:
        """Return the group's fill value for nulls. Replacing outliers does not change a group's median."""
        has_values = F.col("valid_rows") + F.col("extreme_rows") > 0
        return F.coalesce(
            F.when(has_values, self.extreme_replacement()), F.lit(self.blank_group_fill)
        )

    def without_extremes(self, value: Column) -> Column:
        """Return `value` with outliers replaced."""
        should_replace = (value > self.upper) & all_not_null(*self.groups.keys)
        return F.when(should_replace, self.extreme_replacement()).otherwise(value)

    def without_gaps(self, value: Column) -> Column:
        """Return `value` with nulls imputed."""
        return F.coalesce(
            value, F.when(all_not_null(*self.groups.keys), self.missing_replacement())
        )


def impute_mode(df: DataFrame, column: str) -> DataFrame:
    """Fill nulls with the most frequent value."""
    return df.withColumn(column, F.coalesce(column, F.lit(most_frequent(df, column))))


def fix_negative_values(df: DataFrame, column: str) -> DataFrame:
    """Replace negative values with their absolute value, treating them as sign errors."""
    return update_where(df, F.col(column) < 0, {column: -F.col(column)})


def replace_outliers_global_median(
    df: DataFrame, column: str, upper: float
) -> DataFrame:
    """Replace values above `upper` with the median of the remaining values. Nulls are preserved."""
    median = exact_tally(df, null_if_above(column, upper)).pooled_median()
    return update_where(df, F.col(column) > upper, {column: F.lit(median)})


def replace_outliers_group_median(
    df: DataFrame, column: str, upper: float, keys: Sequence[str]
) -> DataFrame:
    """Replace values above `upper` with the group median of valid values, falling back to the global median."""
    medians = GroupMedians.fit(df, F.col(column), upper, keys, count_repaired=False)
    return (
        medians.attach(df)
        .withColumn(column, medians.without_extremes(F.col(column)))
        .select(*df.columns)
    )


def impute_group_median(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Fill nulls with the group median, falling back to the global median."""
    medians = GroupMedians.fit(df, F.col(column), inf, keys, count_repaired=False)
    return (
        medians.attach(df)
        .withColumn(column, medians.without_gaps(F.col(column)))
        .select(*df.columns)
    )
