"""The current state of every order, kept up to date from the change feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulsight.operators.joins import Lookup
from haulsight.operators.selection import latest_per_key
from haulsight.schemas import SHIPMENT_COLUMNS, SHIPMENT_UPDATES
from haulsight.sources.batches import KeyedTable

# Messages for the same order are sequenced by these columns; the greatest is the latest.
VERSION_COLUMNS = ("changed_at", "update_id")
BOOKED = "booked"
DELIVERED = "delivered"
CANCELLED = "cancelled"


def is_cancellation() -> Column:
    """Return whether a message cancels its order."""
    return F.col("change_type") == CANCELLED


class OrderStore:
    """A persisted table with the given `columns` from the latest message for each order.

    Each row stores its version, and cancelled orders are kept as tombstones. Messages can therefore arrive
    out of order, duplicated or in any batching: an older message never overwrites a newer one.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: Sequence[str] = SHIPMENT_COLUMNS
    ):
        self.columns = list(columns)
        self.schema = StructType(
            [SHIPMENT_UPDATES[name] for name in (*columns, *VERSION_COLUMNS)]
        ).add("cancelled", "boolean")
        self.table = KeyedTable(spark, path, self.schema, ["order_id"])

    def create(self, orders: DataFrame) -> None:
        """Initialize the table from deduplicated `orders`, unless it exists. Any message supersedes these rows."""
        null_versions = {
            name: F.lit(None).cast(self.schema[name].dataType)
            for name in VERSION_COLUMNS
        }
        initial_states = orders.select(*self.columns).withColumns(
            {**null_versions, "cancelled": F.lit(False)}
        )
        self.table.create(initial_states, drop_copies=True)

    def changes(
        self, batch_id: int, messages: DataFrame, with_first_states: bool = True
    ) -> DataFrame:
        """Return the updates that `messages` make to the table as of before `batch_id`, each with its `previous` state.

        Any message supersedes an initial state written by `create`. If `with_first_states` is false, initial
        states are not read and `previous` is null for those orders.
        """
        states = messages.select(
            *self.columns, *VERSION_COLUMNS, is_cancellation().alias("cancelled")
        )
        latest = Lookup(
            latest_per_key(states, ["order_id"], VERSION_COLUMNS), ["order_id"]
        )
        stored = self.table.read(before=batch_id, only=latest).filter(
            F.isnotnull("update_id") | with_first_states
        )
        previous = stored.select("order_id", F.struct("*").alias("previous"))
        is_newer = F.struct(*VERSION_COLUMNS) > F.struct(
            *(f"previous.{name}" for name in VERSION_COLUMNS)
        )
        return latest.table.join(previous, "order_id", "left").filter(is_newer)

    def commit(self, batch_id: int, changes: DataFrame) -> None:
        """Upsert the `changes` of a batch. Committing the same batch again overwrites it."""
        self.table.upsert(batch_id, changes)

    def merge(self, messages: DataFrame) -> None:
        """Apply `messages` as the next batch."""
        batch_id = self.table.next_batch()
        self.commit(batch_id, self.changes(batch_id, messages, with_first_states=False))

    def read(self, before: int | None = None) -> DataFrame:
        """Return the orders that are not cancelled, each with the `last_update_id` applied to it."""
        active_orders = self.table.read(before).filter(~F.col("cancelled"))
        return active_orders.select(
            *self.columns, F.col("update_id").alias("last_update_id")
        )
