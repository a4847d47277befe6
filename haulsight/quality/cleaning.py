"""Cleaning and imputation for raw orders.

Six rules are applied in order:

1. Drop orders delivered before their order date. No other rule removes rows, and duplicates are kept.
2. Fill null segments with the most frequent segment.
3. Replace weight outliers with the median valid weight.
4. Replace negative costs with their absolute value.
5. Replace cost outliers with the median valid cost per mode and carrier, falling back to the global median.
6. Fill null costs with the median per mode and carrier, falling back to the global median, both taken after rule 5.

Chaining the rules as six aggregate-and-join steps would scan the input repeatedly. `OrderCleaner` instead fits
all statistics in two scans and then applies the rules in one pass without a shuffle. A fitted cleaner can be
saved, so that later batches and streams are cleaned with the same statistics.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.operators.imputation import GroupMedians, most_frequent, null_if_above
from haulsight.operators.medians import Measure, approximate_tallies, exact_tallies
from haulsight.quality.rules import DEFAULT_RULES, CleaningRules, drop_chrono_violations
from haulsight.runtime import run_concurrently
from haulsight.schemas import MODE_CARRIER
from haulsight.sources.folders import is_complete, write_complete

REPAIRABLE_COLUMNS = ("customer_segment", "weight_kg", "freight_cost")


@dataclass(frozen=True)
class OrderCleaner:
    """Holds fitted imputation statistics and applies them to the selected order `columns`."""

    rules: CleaningRules
    columns: Sequence[str]
    segment_fill: str | None
    median_weight_kg: float | None
    costs: GroupMedians | None

    @classmethod
    def fit(
        cls,
        orders: DataFrame,
        columns: Sequence[str] = REPAIRABLE_COLUMNS,
        rules: CleaningRules = DEFAULT_RULES,
        approximate: bool = False,
        count_repaired: bool = True,
    ) -> "OrderCleaner":
        """Compute imputation statistics for `columns` from raw orders in two shared scans.

        `approximate` uses a single scan, with a rank error of at most 0.1% for each median.
        If `count_repaired` is False, costs imputed by rule 5 are excluded from all statistics.
        """
        valid_orders = drop_chrono_violations(orders)
        cost_args = (F.abs("freight_cost"), rules.max_cost, MODE_CARRIER)
        if tuple(columns) == ("customer_segment",):
            # No median is needed, so a single scan is enough.
            return cls(
                rules,
                tuple(columns),
                most_frequent(valid_orders, "customer_segment"),
                None,
                None,
            )
        measures = {
            "customer_segment": Measure(F.lit(None), ["customer_segment"]),
            "weight_kg": Measure(null_if_above("weight_kg", rules.max_weight_kg)),
            "freight_cost": GroupMedians.measure(*cost_args),
        }
        estimators = {
            "customer_segment": lambda tally: most_frequent(
                tally.group_entries(), "customer_segment", "rows"
            ),
            "weight_kg": lambda tally: tally.pooled_median(),
            "freight_cost": lambda tally: GroupMedians.fit(
                valid_orders, *cost_args, count_repaired, tally
            ),
        }
        compute_tallies = approximate_tallies if approximate else exact_tallies
        tallies = (
            compute_tallies(valid_orders, [measures[column] for column in columns])
            if columns
            else []
        )
        fit_tasks = (
            partial(estimators[column], tally)
            for column, tally in zip(columns, tallies)
        )
        statistics = dict(
            zip(columns, run_concurrently(orders.sparkSession, fit_tasks))
        )
        return cls(
            rules,
            tuple(columns),
            *(statistics.get(column) for column in REPAIRABLE_COLUMNS),
        )

    def attach(self, orders: DataFrame) -> DataFrame:
        """Add the helper columns referenced by the `repairs` expressions."""
        return self.costs.attach(orders) if self.costs else orders

    def repairs(self) -> dict[str, Column]:
        """Return the cleaning expression for each fitted column, to be evaluated on raw rows after `attach`."""
        weight = F.col("weight_kg")
        expressions = {
            "customer_segment": F.coalesce(
                "customer_segment", F.lit(self.segment_fill)
            ),
            "weight_kg": F.when(
                weight > self.rules.max_weight_kg, F.lit(self.median_weight_kg)
            ).otherwise(weight),
        }
        if self.costs:
            expressions["freight_cost"] = self.costs.without_gaps(
                self.costs.without_extremes(F.abs("freight_cost"))
            )
        return {column: expressions[column] for column in self.columns}

    def limited_to(self, columns: Sequence[str]) -> "OrderCleaner":
        """Return a copy restricted to `columns`. Excluding `freight_cost` avoids a join during cleaning."""
        return replace(
            self,
            columns=tuple(columns),
            costs=self.costs if "freight_cost" in columns else None,
        )

    def transform(self, orders: DataFrame) -> DataFrame:
        """Return cleaned orders, dropping unfitted repairable columns so they are not mistaken for clean data."""
        output_columns = [
            name
            for name in orders.columns
            if name in self.columns or name not in REPAIRABLE_COLUMNS
        ]
        return (
            self.attach(drop_chrono_violations(orders))
            .withColumns(self.repairs())
            .select(*output_columns)
        )

    def fitted_rows(self) -> int:
        """Estimate the number of orders used to fit the cost statistics, counting those with a mode and carrier."""
        return self.costs.groups.measures["rows"] or 0

    def cost_table(self) -> DataFrame:
        """Return row counts by cost category, the median cost and the imputation values per mode and carrier."""
        return self.costs.groups.table.select(
            *MODE_CARRIER,
            *(
                F.col(f"{kind}_rows").alias(f"{kind}_costs")
                for kind in GroupMedians.KINDS
            ),
            "group_median",
            self.costs.extreme_replacement().alias("extreme_replacement"),
            self.costs.missing_replacement().alias("missing_replacement"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the statistics to up to two Parquet tables. `summary` is written last as the completion marker."""
        if self.costs:
            write_complete(self.cost_table(), f"{path}/cost_medians")
        numeric_fields = {
            "max_weight_kg": self.rules.max_weight_kg,
            "max_cost": self.rules.max_cost,
            "median_weight_kg": self.median_weight_kg,
            "median_cost": self.costs.overall if self.costs else None,
            "unbilled_cost": self.costs.blank_group_fill if self.costs else None,
        }
        summary = spark.range(1, numPartitions=1).select(
            F.lit(list(self.columns)).cast("array<string>").alias("columns"),
            F.lit(self.segment_fill).cast("string").alias("segment_fill"),
            *(
                F.lit(value).cast("double").alias(name)
                for name, value in numeric_fields.items()
            ),
        )
        write_complete(summary, f"{path}/summary")

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return is_complete(spark, f"{path}/summary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OrderCleaner":
        """Load a cleaner written to `path` by `save`."""
        summary = spark.read.parquet(f"{path}/summary").first()
        rules = CleaningRules(summary["max_weight_kg"], summary["max_cost"])
        cost_medians = None
        if "freight_cost" in summary["columns"]:
            group_stats = spark.read.parquet(f"{path}/cost_medians").select(
                *MODE_CARRIER,
                *(
                    F.col(f"{kind}_costs").alias(f"{kind}_rows")
                    for kind in GroupMedians.KINDS
                ),
                "group_median",
            )
            stored_stats = GroupMedians.store(group_stats, MODE_CARRIER)
            cost_medians = GroupMedians(
                rules.max_cost,
                stored_stats,
                summary["median_cost"],
                summary["unbilled_cost"],
            )
        return cls(
            rules,
            tuple(summary["columns"]),
            summary["segment_fill"],
            summary["median_weight_kg"],
            cost_medians,
        )


def clean_orders(
    orders: DataFrame,
    columns: Sequence[str] = REPAIRABLE_COLUMNS,
    rules: CleaningRules = DEFAULT_RULES,
    approximate: bool = False,
) -> DataFrame:
    """Fit a cleaner on `orders` and apply it to the same data."""
    return OrderCleaner.fit(orders, columns, rules, approximate).transform(orders)
