"""Jobs that update stored tables. Rerunning with the same `output` resumes from the existing state."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from haulsight.changes.corrections import downgrade_same_day
from haulsight.changes.depot_orders import AppendOnlyOrderStore
from haulsight.changes.history import order_history
from haulsight.changes.orders import OrderStore
from haulsight.changes.scorecard import StoredScorecard
from haulsight.operators.imputation import fix_negative_values
from haulsight.quality import depot_lines
from haulsight.runtime import resolve_output_dir, run_concurrently
from haulsight.sources import tables
from haulsight.sources.arrivals import split_feed_into_batches


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downgrade June's Same Day manufacturing orders to Standard and fix negative costs, leaving the rest unchanged."""
    updated = downgrade_same_day(
        tables.raw_shipments(spark, data_dir), "Manufacturing", since=date(2026, 6, 1)
    )
    return fix_negative_values(updated, "freight_cost")


def merge_shipment_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the orders, then merge the change feed in batches, applying upserts and deletes."""
    store = OrderStore(
        spark,
        f"{resolve_output_dir(spark, output, 'merge_shipment_updates')}/current_orders",
    )
    store.create(tables.raw_shipments(spark, data_dir))
    for batch in split_feed_into_batches(tables.shipment_updates(spark, data_dir)):
        store.merge(batch)
    return store.read()


def shipment_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every version of each order with its validity interval, for point-in-time reporting."""
    history = order_history(
        tables.raw_shipments(spark, data_dir), tables.shipment_updates(spark, data_dir)
    )
    return tables.write_parquet(
        history,
        f"{resolve_output_dir(spark, output, 'shipment_history')}/order_history",
    )


def refresh_otd_scorecard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the scorecard, recompute the rows affected by the change feed and report grade changes."""
    scorecard = StoredScorecard(
        spark, f"{resolve_output_dir(spark, output, 'refresh_otd_scorecard')}/scorecard"
    )
    scorecard.create(tables.raw_shipments(spark, data_dir))
    scorecard.apply(tables.shipment_updates(spark, data_dir))
    return scorecard.restatement()


def append_exported_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append orders found only in the depot exports to the orders table, and return them."""
    output = resolve_output_dir(spark, output, "append_exported_orders")
    store = AppendOnlyOrderStore(spark, f"{output}/all_orders")
    lines = depot_lines.validate_lines(tables.export_lines(spark, data_dir))
    _, validated_lines = run_concurrently(
        spark,
        [
            lambda: store.create(tables.raw_shipments(spark, data_dir)),
            lambda: depot_lines.store_by_outcome(lines, f"{output}/depot_lines"),
        ],
    )
    store.append_unknown(depot_lines.loaded_orders(validated_lines))
    return store.added()
