"""Reports on undelivered orders, which on-time reports exclude. Functions take raw orders and deduplicate them."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulsight.functions.dates import REVIEW_END, REVIEW_START
from haulsight.functions.delivery import is_in_transit
from haulsight.functions.records import make_struct
from haulsight.quality.rules import drop_chrono_violations
from haulsight.schemas import DATE_COLUMNS


def in_transit_aging(orders: DataFrame, as_of: date = REVIEW_END) -> DataFrame:
    """Aggregate open order count and value per carrier and aging bucket, based on days overdue on `as_of`."""
    days_overdue = F.datediff(F.lit(as_of), "promised_delivery_date")
    aging_bucket = (
        F.when(days_overdue <= 0, "not_due")
        .when(days_overdue <= 7, "days_1_7")
        .when(days_overdue <= 30, "days_8_30")
        .otherwise("over_30")
    )
    return (
        orders.filter(is_in_transit())
        .select(
            "order_id",
            "carrier",
            aging_bucket.alias("bucket"),
            "order_value",
            "order_date",
        )
        .distinct()
        .groupBy("carrier", "bucket")
        .agg(
            F.count("*").alias("open_orders"),
            F.sum("order_value").alias("open_value"),
            F.min("order_date").alias("oldest_order_date"),
        )
    )


def daily_open_backlog(
    orders: DataFrame, start: date = REVIEW_START, end: date = REVIEW_END
) -> DataFrame:
    """Return end-of-day open and overdue order counts per carrier for each day from `start` to `end`.

    To avoid a calendar join, each order emits count deltas on at most three days. A running sum of each
    carrier's daily deltas gives its backlog.
    """
    order_date = F.col("order_date")
    delivery_date = F.col("actual_delivery_date")
    overdue_start = F.greatest(order_date, F.date_add("promised_delivery_date", 1))
    overdue_flag = (is_in_transit() | (delivery_date > overdue_start)).cast("int")
    deltas = F.array(
        make_struct(day=start, opened=0, overdue=0),
        make_struct(day=order_date, opened=1, overdue=0),
        make_struct(day=overdue_start, opened=0, overdue=overdue_flag),
        make_struct(day=delivery_date, opened=-1, overdue=-overdue_flag),
    )
    daily_deltas = (
        drop_chrono_violations(orders)
        .groupBy("carrier", *DATE_COLUMNS)
        .agg(F.count_distinct("order_id").alias("orders"))
        .select("carrier", "orders", F.inline(deltas))
        .filter(F.col("day") <= end)
        .groupBy("carrier", F.greatest("day", F.lit(start)).alias("day"))
        .agg(
            *(
                F.sum(F.col(column) * F.col("orders")).alias(column)
                for column in ("opened", "overdue")
            )
        )
    )
    carrier_window = Window.partitionBy("carrier").orderBy("day")
    running_totals = daily_deltas.withColumns(
        {
            "last_day": F.coalesce(
                F.date_sub(F.lead("day").over(carrier_window), 1), F.lit(end)
            ),
            "open_orders": F.sum("opened").over(carrier_window),
            "overdue_orders": F.sum("overdue").over(carrier_window),
        }
    )
    return running_totals.select(
        "carrier",
        F.explode(F.sequence("day", "last_day")).alias("report_date"),
        "open_orders",
        "overdue_orders",
    )
