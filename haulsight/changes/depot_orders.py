"""Append depot orders that are missing from the central orders table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulsight.operators.joins import Lookup
from haulsight.operators.selection import latest_per_key
from haulsight.schemas import SHIPMENTS
from haulsight.sources.batches import BatchTable


class AppendOnlyOrderStore:
    """An append-only orders table. Appended orders record their source file in `file_name`."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(
            spark, path, StructType(list(SHIPMENTS)).add("file_name", "string")
        )

    def create(self, orders: DataFrame) -> None:
        """Write `orders` as the initial batch, unless the table already exists."""
        if self.table.next_batch() == 0:
            self.table.write(
                0, orders.withColumn("file_name", F.lit(None).cast("string"))
            )

    def append_unknown(self, depot_orders: DataFrame) -> None:
        """Append orders whose id is not yet stored, keeping the last record per id by file name and line number."""
        incoming = Lookup(
            latest_per_key(depot_orders, ["order_id"], ["file_name", "line_no"]),
            ["order_id"],
        )
        existing_ids = incoming.prune(self.table.read().select("order_id")).distinct()
        self.table.write(
            self.table.next_batch(),
            incoming.table.join(existing_ids, "order_id", "left_anti"),
        )

    def added(self) -> DataFrame:
        """Return the orders appended from depot files."""
        return self.table.read(self.table.batches()[1:])
