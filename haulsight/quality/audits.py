"""Data quality audits of the raw orders and of the changes made by cleaning."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from haulsight.functions.dates import month_label, month_start
from haulsight.functions.delivery import has_valid_dates
from haulsight.functions.logic import any_of, null_as_false
from haulsight.functions.numbers import percentage
from haulsight.functions.records import make_struct
from haulsight.operators.imputation import impute_mode, replace_outliers_group_median
from haulsight.quality.cleaning import OrderCleaner
from haulsight.quality.rules import DEFAULT_RULES, CleaningRules, drop_chrono_violations
from haulsight.schemas import SHIPMENT_COLUMNS

log = logging.getLogger(__name__)


def write_cleaned(
    raw: DataFrame, cleaner: OrderCleaner, write: Callable[[DataFrame], object]
) -> None:
    """Pass the cleaned orders to `write`, and log the row, null and violation counts observed during that write."""
    null_counts = [
        F.expr(f"count_if({name} IS NULL) AS {name}") for name in SHIPMENT_COLUMNS
    ]
    metrics = [F.count("*").alias("rows"), F.struct(*null_counts).alias("nulls")]
    violations = F.struct(
        *(
            F.count_if(violated).alias(rule)
            for rule, violated in cleaner.rules.violations().items()
        )
    )
    before, after = Observation(), Observation()
    write(
        cleaner.transform(
            raw.observe(before, *metrics, violations.alias("violations"))
        ).observe(after, *metrics)
    )
    log.info(
        "Before cleaning: %d rows, nulls %s",
        before.get["rows"],
        before.get["nulls"].asDict(),
    )
    log.info("Violations: %s", before.get["violations"].asDict())
    log.info(
        "After cleaning: %d rows, nulls %s",
        after.get["rows"],
        after.get["nulls"].asDict(),
    )


def null_profile(raw: DataFrame, cleaner: OrderCleaner) -> DataFrame:
    """Count nulls per column at the `raw` and `cleaned` stages in a single scan."""
    stages = {
        "raw": (F.lit(True), {}),
        "cleaned": (has_valid_dates(), cleaner.repairs()),
    }
    entries = (
        make_struct(
            stage=stage,
            column_name=name,
            null_count=F.count_if(row_filter & F.isnull(repairs.get(name, name))),
            row_count=F.count_if(row_filter),
        )
        for stage, (row_filter, repairs) in stages.items()
        for name in SHIPMENT_COLUMNS
    )
    return (
        cleaner.attach(raw)
        .agg(F.array(*entries).alias("entries"))
        .select(F.inline("entries"))
    )


def violation_counts(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Count the rows that violate each rule. A row can violate multiple rules."""
    entries = (
        make_struct(rule=rule, violations=F.count_if(violated))
        for rule, violated in rules.violations().items()
    )
    return raw.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))


def cleaning_summary(raw: DataFrame, cleaner: OrderCleaner) -> DataFrame:
    """Return one row with the input, removed and output row counts, and the segment and weight fill values."""
    return raw.agg(
        F.count("*").alias("rows_in"),
        F.count_if(~has_valid_dates()).alias("rows_removed"),
        F.count_if(has_valid_dates()).alias("rows_out"),
        F.lit(cleaner.segment_fill).cast("string").alias("segment_fill"),
        F.lit(cleaner.median_weight_kg).cast("double").alias("median_weight_kg"),
    )


def repair_log(raw: DataFrame, cleaner: OrderCleaner) -> DataFrame:
    """Return one row per order and violated rule, with the amount immediately before and after applying that rule."""
    violations = cleaner.rules.violations()
    repairs = cleaner.repairs()
    cost = F.col("freight_cost")
    null_amount = F.lit(None).cast("double")
    amounts_by_rule = {
        "extreme_weight": (F.col("weight_kg"), repairs["weight_kg"]),
        "negative_cost": (cost, F.abs(cost)),
        "extreme_cost": (F.abs(cost), cleaner.costs.without_extremes(F.abs(cost))),
        "missing_cost": (cost, repairs["freight_cost"]),
    }

    def build_log_entry(rule: str) -> Column:
        old, new = amounts_by_rule.get(rule, (null_amount, null_amount))
        segment = (
            repairs["customer_segment"]
            if rule == "missing_segment"
            else F.lit(None).cast("string")
        )
        return make_struct(
            broken=violations[rule],
            rule=rule,
            old_amount=old,
            new_amount=new,
            new_segment=segment,
        )

    invalid_orders = cleaner.attach(raw.filter(any_of(violations.values())))
    entries = invalid_orders.select(
        "order_id", F.inline(F.array(*map(build_log_entry, violations)))
    )
    return entries.filter("broken").drop("broken").distinct()


def defects_by_carrier_month(raw: DataFrame, cleaner: OrderCleaner) -> DataFrame:
    """Compute the defect rate and the spend before and after cleaning, by carrier and order month."""
    return (
        cleaner.attach(raw)
        .groupBy("carrier", month_start().alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(any_of(cleaner.rules.violations().values())).alias(
                "defective_rows"
            ),
            F.sum("freight_cost").alias("raw_spend"),
            F.sum(F.when(has_valid_dates(), cleaner.repairs()["freight_cost"])).alias(
                "cleaned_spend"
            ),
        )
        .select(
            "carrier",
            month_label("month").alias("order_month"),
            "row_count",
            "defective_rows",
            percentage("defective_rows", "row_count").alias("defect_pct"),
            "raw_spend",
            "cleaned_spend",
        )
    )


def find_duplicate_order_ids(orders: DataFrame) -> DataFrame:
    """Find duplicated orders and the amount by which their duplicates overstate reported spend."""
    return (
        orders.groupBy("order_id", "carrier", "freight_cost")
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .select(
            "order_id",
            "carrier",
            "copies",
            ((F.col("copies") - 1) * F.col("freight_cost")).alias("overstated_cost"),
        )
    )


def impute_weights_by_segment(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Replace weight outliers with their customer segment's median, as an alternative to the global median rule."""
    orders = impute_mode(drop_chrono_violations(raw), "customer_segment").select(
        "order_id",
        "customer_segment",
        "weight_kg",
        null_as_false(F.col("weight_kg") > rules.max_weight_kg).alias("was_outlier"),
    )
    return replace_outliers_group_median(
        orders, "weight_kg", rules.max_weight_kg, ["customer_segment"]
    )
