"""Query orders published by an earlier run, without reading or cleaning the raw orders."""

from pyspark.sql import DataFrame, SparkSession

from haulsight.functions.sqlite_dates import register_sqlite_dates
from haulsight.reports.standing import STANDING_REPORTS, build_overview, run_sql
from haulsight.sources.tables import ORDERS_TABLE, open_table


def query_published(
    spark: SparkSession, output: str, statement: str | None = None
) -> DataFrame:
    """Open and query the `freight_orders` table that a refresh or load wrote under `output`.

    If `statement` is omitted, return the rows of the eight standing reports in display order.
    """
    orders = open_table(spark, f"{output}/{ORDERS_TABLE}")
    if statement is None:
        return build_overview(
            {report: report.rows(orders) for report in STANDING_REPORTS}
        )
    register_sqlite_dates(spark)
    return run_sql(orders, statement)
