"""Schema-validated readers for the input tables, and writers for Parquet and catalog tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from haulsight import schemas
from haulsight.operators.columns import normalize_dates
from haulsight.sources.csv_files import read_csv
from haulsight.sources.folders import list_complete_folders, qualify_path, mark_complete

ORDERS_TABLE = "freight_orders"
# `csv-lines` has no multiline records, so a file can be split across tasks.
CSV_FORMATS = ("csv", "csv-lines")
SHIPMENT_FORMATS = ("parquet", "orc", *CSV_FORMATS)


def load_shipments(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    coerce_dates: bool = False,
) -> DataFrame:
    """Load orders in the twelve-column schema, converting NaN to null. Raise on a missing or mistyped column.

    With `coerce_dates`, the three date columns may also be strings or timestamps; see `normalize_dates`.
    """
    if file_format not in SHIPMENT_FORMATS:
        raise ValueError(
            f"format must be one of {', '.join(SHIPMENT_FORMATS)}, not {file_format}"
        )
    if file_format in CSV_FORMATS:
        schema = (
            schemas.with_string_dates(schemas.SHIPMENTS)
            if coerce_dates
            else schemas.SHIPMENTS
        )
        df = read_csv(spark, path, schema, multiline=file_format == "csv")
    else:
        df = spark.read.format(file_format).load(path)
    return schemas.conform_to_schema(
        normalize_dates(df, schemas.DATE_COLUMNS) if coerce_dates else df,
        schemas.SHIPMENTS,
    )


def input_table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table under `data_dir`."""
    return f"{data_dir}/{table}.parquet"


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    return schemas.conform_to_schema(
        spark.read.parquet(input_table_path(data_dir, name)), schema
    )


def raw_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uncleaned orders. Rows with the same `order_id` are duplicates."""
    return load_shipments(spark, input_table_path(data_dir, "raw_shipments"))


def shipment_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed of full order snapshots. Messages with the same `update_id` are duplicates."""
    return _read_table(spark, data_dir, "shipment_updates", schemas.SHIPMENT_UPDATES)


def bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read new orders that have no ID, promised date or price. Rows with the same `booking_no` are duplicates."""
    return _read_table(spark, data_dir, "bookings", schemas.BOOKINGS)


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the depot CSV exports as numbered, unparsed lines."""
    return _read_table(spark, data_dir, "export_lines", schemas.EXPORT_LINES)


def lane_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the road distances, at most one per (origin, destination) pair."""
    return _read_table(spark, data_dir, "lane_distances", schemas.LANE_DISTANCES)


def service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the promised delivery time per shipping mode, in calendar days."""
    return _read_table(spark, data_dir, "service_levels", schemas.SERVICE_LEVELS)


def rate_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the contracted rates per shipping mode."""
    return _read_table(spark, data_dir, "rate_cards", schemas.RATE_CARDS)


def carrier_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order volumes that carriers have committed to. Rows with the same `commitment_id` are duplicates."""
    return _read_table(spark, data_dir, "carrier_capacity", schemas.CARRIER_CAPACITY)


def penalty_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily late-delivery penalty and its cap per shipping mode, as percentages of order value."""
    return _read_table(spark, data_dir, "penalty_terms", schemas.PENALTY_TERMS)


def segment_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the gross margin before freight per customer segment, as a percentage of order value."""
    return _read_table(spark, data_dir, "segment_margins", schemas.SEGMENT_MARGINS)


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet directory at `path` with `rows` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_partitioned(
    rows: DataFrame, path: str, partition_column: str, keep_others: bool = False
) -> DataFrame:
    """Write `rows` partitioned by `partition_column` and return the full stored table.

    With `keep_others`, use dynamic partition overwrite to replace only the partitions present in `rows`. There is
    no shuffle: each task writes one file per value it sees, so `partition_column` should have low cardinality.
    """
    writer = rows.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic" if keep_others else "static"
    )
    writer.partitionBy(partition_column).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def _latest_load_id(spark: SparkSession, path: str) -> int:
    return max(map(int, list_complete_folders(spark, f"{path}/loads/*")), default=-1)


def _copy(path: str, load_id: int) -> str:
    return f"{path}/copy-{load_id % 2}"


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether `replace_table` has committed a load at `path`."""
    return _latest_load_id(spark, path) >= 0


def open_table(spark: SparkSession, path: str, name: str = ORDERS_TABLE) -> DataFrame:
    """Open the latest load that `replace_table` committed at `path`, from any process, as the temp view `name`."""
    if (load_id := _latest_load_id(spark, path)) < 0:
        raise ValueError(f"no table has been published at {path}")
    spark.read.parquet(_copy(path, load_id)).createOrReplaceTempView(name)
    return spark.table(name)


def replace_table(rows: DataFrame, path: str, name: str = ORDERS_TABLE) -> DataFrame:
    """Create or fully replace the catalog table `name`, stored at `path`, and return it.

    Loads alternate between two directories and get a commit marker under `loads` once fully written, so a failed
    load leaves the previous one readable and old loads do not accumulate. Concurrent loads are not supported.
    """
    spark = rows.sparkSession
    load_id = _latest_load_id(spark, path) + 1
    rows.write.mode("overwrite").parquet(_copy(path, load_id))
    mark_complete(spark, f"{path}/loads/{load_id}")
    spark.catalog.dropTempView(name)
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": name})
    # Qualify the path because the catalog resolves relative paths against the warehouse directory.
    return spark.catalog.createTable(
        name, qualify_path(spark, _copy(path, load_id)), "parquet", rows.schema
    )
