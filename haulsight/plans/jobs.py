"""Jobs that publish the cleaned orders. Each reads its input tables from `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from haulsight.plans import consolidation, published, refresh
from haulsight.runtime import resolve_output_dir
from haulsight.sources import tables


def full_refresh_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the raw orders and publish the CSV export, the table, eight reports and six dashboard datasets."""
    source_path = tables.input_table_path(data_dir, "raw_shipments")
    return refresh.full_refresh(
        spark, source_path, resolve_output_dir(spark, output, "full_refresh")
    )


def replace_orders_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the `freight_orders` table with the cleaned orders and return its monthly control totals."""
    refresh.load_orders_table(
        tables.raw_shipments(spark, data_dir),
        resolve_output_dir(spark, output, "orders_table"),
    )
    return refresh.compute_control_totals(spark)


def query_published_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the standing reports on the orders table under `output`, cleaning and loading it first only if missing."""
    output = resolve_output_dir(spark, output, "orders_table")
    if not tables.is_published(spark, f"{output}/{tables.ORDERS_TABLE}"):
        refresh.load_orders_table(tables.raw_shipments(spark, data_dir), output)
    return published.query_published(spark, output)


def consolidate_and_republish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge in the change feed and depot orders, republish the table and reports, and return reconciliation totals."""
    sources = (
        load(spark, data_dir)
        for load in (tables.shipment_updates, tables.raw_shipments, tables.export_lines)
    )
    return consolidation.republish(
        *sources, resolve_output_dir(spark, output, "consolidation")
    )
