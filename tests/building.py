"""Builders for small test rows and tables. All names and values are synthetic."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulsight import schemas

BASE_DATE = date(2025, 7, 1)
BASE_TIMESTAMP = datetime(2026, 7, 1, 12)
TABLE_SCHEMAS = {
    "raw_shipments": schemas.SHIPMENTS,
    "shipment_updates": schemas.SHIPMENT_UPDATES,
    "export_lines": schemas.EXPORT_LINES,
    "bookings": schemas.BOOKINGS,
    "lane_distances": schemas.LANE_DISTANCES,
    "service_levels": schemas.SERVICE_LEVELS,
    "rate_cards": schemas.RATE_CARDS,
    "carrier_capacity": schemas.CARRIER_CAPACITY,
    "penalty_terms": schemas.PENALTY_TERMS,
    "segment_margins": schemas.SEGMENT_MARGINS,
}


def order(
    order_id: object,
    delay: int | None = 0,
    order_date: date = BASE_DATE,
    **overrides: object,
) -> dict:
    """Build a valid order due in five days and delivered `delay` days late, or still in transit if `delay` is None."""
    promised_date = order_date + timedelta(5)
    return {
        "order_id": str(order_id),
        "order_date": order_date,
        "shipping_mode": "Standard",
        "carrier": "A",
        "origin_region": "North",
        "destination_region": "South",
        "order_value": 100_000.0,
        "weight_kg": 100.0,
        "customer_segment": "Retail",
        "promised_delivery_date": promised_date,
        "actual_delivery_date": (
            None if delay is None else promised_date + timedelta(delay)
        ),
        "freight_cost": 1_000.0,
    } | overrides


def make_message(
    update_id: int, change_type: str, state: dict, hour: float = 0, lag: float = 0
) -> dict:
    """Build a feed message for a change made `hour` hours after `BASE_TIMESTAMP` and received `lag` hours later."""
    changed_at = BASE_TIMESTAMP + timedelta(hours=hour)
    received_at = changed_at + timedelta(hours=lag)
    return {
        "update_id": update_id,
        "change_type": change_type,
        "changed_at": changed_at,
        "received_at": received_at,
    } | state


def _to_arrow_table(rows: Sequence[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession,
    rows: Sequence[dict | tuple],
    schema: StructType | str = schemas.SHIPMENTS,
) -> DataFrame:
    """Create a DataFrame from `rows`, using the shipments schema by default."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_parquet_file(
    path: Path, rows: Sequence[dict | tuple], schema: StructType
) -> None:
    """Write the rows as a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_tables(data_dir: Path, **tables: Sequence[dict | tuple]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet_file(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)
