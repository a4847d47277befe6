"""Order version history with validity intervals (SCD Type 2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.changes.orders import VERSION_COLUMNS, is_cancellation
from haulsight.operators.ordering import (
    MAX_ROWS_PER_WINDOW,
    find_large_groups,
    scan_in_order,
)

TRACKED_COLUMNS = ("carrier", "actual_delivery_date", "freight_cost")


def order_history(
    orders: DataFrame, changes: DataFrame, max_rows_per_task: int = MAX_ROWS_PER_WINDOW
) -> DataFrame:
    """Return one row per version: the `initial` one from `orders`, then one per change, numbered chronologically.

    A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive); null means unbounded. To handle
    skew, an order with more than `max_rows_per_task` changes is split across several tasks.
    """
    initial = (
        orders.select("order_id", *TRACKED_COLUMNS)
        .distinct()
        .withColumn("change_type", F.lit("initial"))
    )
    distinct_changes = changes.select(
        "order_id", *TRACKED_COLUMNS, "change_type", *VERSION_COLUMNS
    ).distinct()
    versions = scan_in_order(
        distinct_changes.unionByName(initial, allowMissingColumns=True),
        order=[F.asc_nulls_first(name) for name in VERSION_COLUMNS],
        keys=["order_id"],
        totals={"version_no": F.lit(1)},
        following={"valid_to": F.col("changed_at")},
        large_groups=find_large_groups(changes, ["order_id"], max_rows_per_task),
    )
    return versions.select(
        "order_id",
        F.col("version_no").cast("int"),
        "update_id",
        "change_type",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        (F.isnull("valid_to") & ~is_cancellation()).alias("is_current"),
        *TRACKED_COLUMNS,
    )
