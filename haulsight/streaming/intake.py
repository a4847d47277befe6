"""Streaming ingestion of depot files, order messages and bookings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from haulsight.functions.delivery import has_valid_dates
from haulsight.operators.columns import update_where
from haulsight.pricing.tariff import with_price
from haulsight.quality import depot_lines
from haulsight.quality.cleaning import OrderCleaner
from haulsight.runtime import run_concurrently
from haulsight.schemas import BOOKINGS, EXPORT_LINES, LANE, MODE_CARRIER, SHIPMENTS
from haulsight.sources.batches import BatchTable, KeyedTable
from haulsight.sources.depot_files import read_lines
from haulsight.streaming.base import StreamJob, deduplicate_stream


class DepotFileIngestion(StreamJob):
    """Ingests each depot file once into `orders` and `quarantine`, recording per-file load statistics in `ledger`."""

    def __init__(self, spark: SparkSession, output: str, line_end: str | None = None):
        super().__init__(spark, output)
        self.line_end = line_end
        self.orders = BatchTable(
            spark,
            f"{output}/orders",
            StructType([EXPORT_LINES["file_name"], *SHIPMENTS]),
        )
        self.quarantine = BatchTable(
            spark,
            f"{output}/quarantine",
            "file_name string, reason string, bad_column string, line_text string",
        )
        self.ledger = BatchTable(
            spark,
            f"{output}/ledger",
            "file_name string, loaded_lines long, quarantined_lines long, first_order_date date, last_order_date date",
        )

    def source(self, reader: DataStreamReader, landing: str) -> DataFrame:
        return read_lines(reader, landing, self.line_end)

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "files": depot_lines.validate_lines(source).writeStream.foreachBatch(
                self._load
            )
        }

    def _load(self, lines: DataFrame, batch_id: int) -> None:
        is_loaded = F.col("outcome") == depot_lines.LOADED
        ledger_entries = lines.groupBy("file_name").agg(
            F.count_if(is_loaded).alias("loaded_lines"),
            F.count_if(F.col("outcome") == depot_lines.QUARANTINED).alias(
                "quarantined_lines"
            ),
            F.min(F.when(is_loaded, F.col("order_date"))).alias("first_order_date"),
            F.max(F.when(is_loaded, F.col("order_date"))).alias("last_order_date"),
        )
        outputs = {
            self.orders: depot_lines.loaded_orders(lines),
            self.quarantine: depot_lines.quarantined_lines(lines),
            self.ledger: ledger_entries,
        }
        lines.persist()
        try:
            run_concurrently(
                self.spark,
                (partial(table.write, batch_id, df) for table, df in outputs.items()),
            )
        finally:
            lines.unpersist()

    def read(self) -> DataFrame:
        """Return the ledger aggregated by file, since a large file may span multiple batches."""
        return (
            self.ledger.read()
            .groupBy("file_name")
            .agg(
                F.sum("loaded_lines").alias("loaded_lines"),
                F.sum("quarantined_lines").alias("quarantined_lines"),
                F.min("first_order_date").alias("first_order_date"),
                F.max("last_order_date").alias("last_order_date"),
            )
        )


class MessageCleaning(StreamJob):
    """Appends deduplicated messages to `messages`, cleaned with statistics fitted once before the stream starts.

    Messages with invalid dates are written unchanged to the `quarantined=true` partition.
    """

    def __init__(self, spark: SparkSession, output: str, historical_orders: DataFrame):
        super().__init__(spark, output)
        statistics_path = f"{output}/statistics"
        if OrderCleaner.is_saved(spark, statistics_path):
            self.cleaner = OrderCleaner.load(spark, statistics_path)
        else:
            self.cleaner = OrderCleaner.fit(historical_orders, count_repaired=False)
            self.cleaner.save(spark, statistics_path)

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        messages = self.cleaner.attach(deduplicate_stream(source, ["update_id"]))
        cleaned = update_where(messages, has_valid_dates(), self.cleaner.repairs())
        flagged = cleaned.select(
            *self.schema.names, (~has_valid_dates()).alias("quarantined")
        )
        return {
            "messages": self.append_to("messages", flagged).partitionBy("quarantined")
        }

    def messages(self, quarantined: bool = False) -> DataFrame:
        """Return all columns of the cleaned messages, or of the quarantined ones if `quarantined` is set."""
        stored = self.appended(
            "messages", StructType(list(self.schema)).add("quarantined", "boolean")
        )
        return stored.filter(F.col("quarantined") == quarantined).drop("quarantined")

    def read(self) -> DataFrame:
        return self.messages().select("update_id", "order_id", *self.cleaner.columns)


class BookingSpend(StreamJob):
    """Prices deduplicated bookings and upserts the committed spend per order date and carrier into `spend`."""

    schema = BOOKINGS

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        lane_distances: DataFrame,
        rate_cards: DataFrame,
    ):
        super().__init__(spark, output)
        self.lane_distances = lane_distances
        self.rate_cards = rate_cards
        self.spend = KeyedTable(
            spark,
            f"{output}/spend",
            "order_date date, carrier string, total_bookings long, unpriced_bookings long, committed_spend double",
            keys=["order_date", "carrier"],
        )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        bookings = source.select(
            "booking_no", "order_date", *MODE_CARRIER, *LANE, "order_value", "weight_kg"
        )
        totals = (
            with_price(
                deduplicate_stream(bookings, ["booking_no"]),
                self.lane_distances,
                self.rate_cards,
            )
            .groupBy(*self.spend.keys)
            .agg(
                F.count("*").alias("total_bookings"),
                F.count_if(F.isnull("price")).alias("unpriced_bookings"),
                F.sum("price").alias("committed_spend"),
            )
        )
        return {"spend": self.upsert_into(self.spend, totals)}

    def read(self) -> DataFrame:
        return self.spend.read()
