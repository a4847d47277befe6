"""Bulk corrections of stored orders."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.functions.costs import STANDARD, is_same_day
from haulsight.operators.columns import update_where


def downgrade_same_day(
    orders: DataFrame, segment: str, since: date, extra_days: int = 5
) -> DataFrame:
    """Move a segment's Same Day orders from `since` onward to Standard, extend the promised date and null the cost."""
    is_affected = (
        is_same_day()
        & (F.col("customer_segment") == segment)
        & (F.col("order_date") >= since)
    )
    return update_where(
        orders,
        is_affected,
        {
            "shipping_mode": F.lit(STANDARD),
            "promised_delivery_date": F.date_add("promised_delivery_date", extra_days),
            "freight_cost": F.lit(None),
        },
    )
