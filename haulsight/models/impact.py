"""Estimate the business cost of late and expedited freight. Duplicate orders are counted once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulsight.functions.costs import EXPRESS, SAME_DAY, STANDARD
from haulsight.functions.dates import month_index, quarter_label
from haulsight.functions.delivery import delay_days, is_late
from haulsight.functions.logic import all_not_null, null_as_false
from haulsight.functions.names import plain_name
from haulsight.functions.numbers import percentage
from haulsight.operators.joins import lookup
from haulsight.quality.rules import delivered_only
from haulsight.runtime import checkpoint_and_measure
from haulsight.schemas import LANE

ACCOUNT_KEYS = ("customer_segment", *LANE)


def _sum_where(condition: Column, value: Column | str) -> Column:
    return F.sum(
        F.when(condition, F.col(value) if isinstance(value, str) else value).otherwise(
            0
        )
    )


def penalty_exposure(orders: DataFrame, terms: DataFrame) -> DataFrame:
    """Calculate liquidated damages per lane and `quarter` of the missed promised delivery date.

    A late delivery accrues a daily percentage of its order value, up to a cap, according to the `terms` matched on
    its normalised mode name. Late orders without a positive value are counted in `unvalued_orders`, and those whose
    mode has no terms in `orders_without_terms`; neither adds a penalty.
    """
    accrued_pct = F.col("days") * F.col("daily_penalty_pct")
    cap_pct = F.col("max_penalty_pct")
    penalty = F.col("value") * F.least(accrued_pct, cap_pct) / 100
    terms_by_mode = terms.groupBy(plain_name("shipping_mode").alias("mode")).agg(
        *(
            F.min_by(name, "shipping_mode").alias(name)
            for name in ("daily_penalty_pct", "max_penalty_pct")
        )
    )
    late_orders = (
        delivered_only(orders)
        .filter(is_late())
        .select(
            "order_id",
            *LANE,
            F.trunc("promised_delivery_date", "quarter").alias("quarter"),
            plain_name("shipping_mode").alias("mode"),
            delay_days().alias("days"),
            F.when(F.col("order_value") > 0, F.col("order_value")).alias("value"),
        )
        .distinct()
    )
    return (
        lookup(late_orders, terms_by_mode, ["mode"])
        .groupBy(*LANE, "quarter")
        .agg(
            F.count("*").alias("late_orders"),
            F.sum("days").alias("late_days"),
            F.count_if(accrued_pct > cap_pct).alias("capped_orders"),
            F.count_if(F.isnull("value")).alias("unvalued_orders"),
            F.count_if(cap_pct.isNull()).alias("orders_without_terms"),
            _sum_where(F.isnotnull("value"), "value").alias("late_order_value"),
            _sum_where(penalty.isNotNull(), penalty).alias("penalty"),
        )
        .withColumn("quarter", quarter_label("quarter"))
    )


def margin_erosion(
    cleaned_orders: DataFrame,
    margins: DataFrame,
    expedited_modes: Sequence[str] = (SAME_DAY, EXPRESS),
) -> DataFrame:
    """Calculate each segment's share of gross margin spent on `expedited_modes`, and on their premium alone.

    Gross margin is order value times the segment's percentage in `margins`, or null for an unlisted segment. The
    premium is the extra cost over shipping the same weight at the lane's Standard price per kilogram, falling back
    to the network-wide price for lanes without Standard orders. Only orders with a positive value and weight and a
    non-null cost are used.
    """
    is_expedited = F.col("shipping_mode").isin(*expedited_modes)
    is_standard = F.col("shipping_mode") == STANDARD
    segment_lane_totals, metrics = checkpoint_and_measure(
        cleaned_orders.filter(
            (F.col("order_value") > 0)
            & (F.col("weight_kg") > 0)
            & F.isnotnull("freight_cost")
        )
        .select(
            "order_id",
            "customer_segment",
            *LANE,
            "shipping_mode",
            "order_value",
            "weight_kg",
            "freight_cost",
        )
        .distinct()
        .groupBy("customer_segment", *LANE)
        .agg(
            F.count("*").alias("total_orders"),
            F.count_if(is_expedited).alias("expedited_orders"),
            F.sum("order_value").alias("order_value"),
            _sum_where(is_expedited, "freight_cost").alias("expedited_cost"),
            _sum_where(is_expedited, "weight_kg").alias("expedited_kg"),
            _sum_where(is_standard, "freight_cost").alias("standard_cost"),
            _sum_where(is_standard, "weight_kg").alias("standard_kg"),
        ),
        per_kg=F.try_divide(F.sum("standard_cost"), F.sum("standard_kg")),
    )
    lane_window = Window.partitionBy(*LANE)
    lane_per_kg = F.try_divide(
        F.sum("standard_cost").over(lane_window), F.sum("standard_kg").over(lane_window)
    )
    premium = F.col("expedited_cost") - F.col("expedited_kg") * F.coalesce(
        lane_per_kg, F.lit(metrics["per_kg"])
    )
    sum_columns = (
        "total_orders",
        "expedited_orders",
        "order_value",
        "expedited_cost",
        "expedited_premium",
    )
    by_segment = segment_lane_totals.withColumn("expedited_premium", premium).groupBy(
        "customer_segment"
    )
    return (
        lookup(
            by_segment.agg(*(F.sum(name).alias(name) for name in sum_columns)),
            margins,
            ["customer_segment"],
        )
        .withColumn(
            "gross_margin", F.col("order_value") * F.col("gross_margin_pct") / 100
        )
        .withColumn("margin_consumed_pct", percentage("expedited_cost", "gross_margin"))
        .withColumn(
            "margin_avoidable_pct", percentage("expedited_premium", "gross_margin")
        )
    )


def _account_months(cleaned_orders: DataFrame, inactive_months: int) -> DataFrame:
    """Return account-months with a delivery, flagged for any late delivery (`was_late`) and later churn (`lapsed`)."""
    monthly_activity, metrics = checkpoint_and_measure(
        cleaned_orders.filter(all_not_null(*LANE))
        .groupBy(*ACCOUNT_KEYS, month_index().alias("month"))
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.bool_or(is_late()).alias("was_late"),
        ),
        last_month=F.max("month"),
    )
    next_active_month = F.lead("month").over(
        Window.partitionBy(*ACCOUNT_KEYS).orderBy("month")
    )
    churn_cutoff = F.col("month") + inactive_months
    outcomes = monthly_activity.withColumn(
        "lapsed", ~null_as_false(next_active_month <= churn_cutoff)
    )
    return outcomes.filter(
        F.isnotnull("was_late") & (churn_cutoff <= F.lit(metrics["last_month"]))
    )


def churn_risk(cleaned_orders: DataFrame, inactive_months: int = 3) -> DataFrame:
    """Estimate each segment's increase in churn rate after a month with a late delivery.

    Orders have no customer id, so a segment and lane pair is the proxy for an account. An account churns if it
    places no order in the next `inactive_months`; months too recent to observe this are excluded. Volume is a
    confounder (busy accounts have more late deliveries and churn less), so months are stratified by order count and
    pooled with Mantel-Haenszel weights. The rates, the risk difference and its standard error are in percentage
    points, and null where no months are comparable. The result does not establish causation.
    """
    was_late = F.col("was_late")
    churned = F.col("lapsed").cast("double")
    strata = (
        _account_months(cleaned_orders, inactive_months)
        .groupBy("customer_segment", "orders")
        .agg(
            F.count_if(was_late).alias("late"),
            F.count_if(~was_late).alias("punctual"),
            F.avg(F.when(was_late, churned)).alias("late_rate"),
            F.avg(F.when(~was_late, churned)).alias("punctual_rate"),
            F.avg(churned).alias("rate"),
        )
    )
    month_count = F.col("late") + F.col("punctual")
    weight = F.expr("double(late) * punctual / (late + punctual)")

    def pool_rate(rate: Column) -> Column:
        return percentage(F.sum(weight * rate), F.sum(weight))

    return strata.groupBy("customer_segment").agg(
        F.sum(month_count).alias("account_months"),
        F.sum("late").alias("late_account_months"),
        pool_rate(F.col("punctual_rate")).alias("lapse_pct_after_on_time"),
        pool_rate(F.col("late_rate")).alias("lapse_pct_after_late"),
        pool_rate(F.col("late_rate") - F.col("punctual_rate")).alias(
            "added_risk_points"
        ),
        percentage(
            F.sqrt(F.sum(weight * F.col("rate") * (1 - F.col("rate")))), F.sum(weight)
        ).alias("standard_error"),
    )
