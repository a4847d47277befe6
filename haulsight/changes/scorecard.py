"""A persisted on-time scorecard, updated incrementally from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.carriers.scorecard import SCORECARD_KEYS, build_scorecard, otd_scorecard
from haulsight.changes.orders import OrderStore
from haulsight.functions.dates import month_label
from haulsight.functions.delivery import is_delivered, is_on_time
from haulsight.functions.logic import all_of
from haulsight.operators.joins import Lookup
from haulsight.runtime import checkpoint, run_concurrently
from haulsight.schemas import CARRIER_LANE, DATE_COLUMNS
from haulsight.sources.batches import KeyedTable

COUNT_COLUMNS = ("total_orders", "on_time_orders")


class StoredScorecard:
    """The cells of `otd_scorecard`, plus the order state needed to retract a delivery from them.

    Each batch subtracts the previous state of every changed order, adds the new one, and writes only the cells
    whose counts change. It reads the tables as of before that batch, so replaying it is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.orders = OrderStore(
            spark, f"{path}/orders", ["order_id", *CARRIER_LANE, *DATE_COLUMNS]
        )
        self.cells = KeyedTable(
            spark,
            f"{path}/cells",
            otd_scorecard(self.orders.read(before=0)).schema,
            SCORECARD_KEYS,
        )

    def create(self, orders: DataFrame) -> None:
        """Write the scorecard of the deduplicated `orders` as batch 0, unless it already exists."""
        self.orders.create(orders)
        self.cells.create(otd_scorecard(self.orders.read(before=1)))

    def _count_changes(self, changes: DataFrame) -> DataFrame:
        additions = changes.select(*self.orders.schema.names, F.lit(1).alias("sign"))
        retractions = changes.select("previous.*", F.lit(-1).alias("sign"))
        return (
            additions.unionByName(retractions)
            .filter(~F.col("cancelled") & is_delivered())
            .groupBy(month_label().alias("order_month"), *CARRIER_LANE)
            .agg(
                F.sum("sign").alias("total_orders"),
                F.sum(F.col("sign") * is_on_time().cast("int")).alias("on_time_orders"),
            )
            .filter((F.col("total_orders") != 0) | (F.col("on_time_orders") != 0))
        )

    def apply(self, messages: DataFrame, batch_id: int | None = None) -> None:
        """Apply `messages` as `batch_id` (default: the next batch). The cells are written last, which commits it."""
        batch_id = self.cells.next_batch() if batch_id is None else batch_id
        changes = checkpoint(self.orders.changes(batch_id, messages))
        deltas, _ = run_concurrently(
            self.spark,
            [
                lambda: Lookup(self._count_changes(changes), SCORECARD_KEYS),
                lambda: self.orders.commit(batch_id, changes),
            ],
        )
        counts = self.cells.totals_with(batch_id, deltas)
        self.cells.upsert(
            batch_id, build_scorecard(counts), delete_where=F.col("total_orders") == 0
        )

    def read(self, since: int | None = None) -> DataFrame:
        """Return the current scorecard. If `since` is given, add the values after that batch as `previous_` columns."""
        return (
            self.cells.read()
            if since is None
            else self.cells.read_with_previous(before=since + 1)
        )

    def restatement(self, since: int = 0) -> DataFrame:
        """Return the scorecard with each cell's `previous_status` after batch `since` and a `restated` flag."""
        is_unchanged = all_of(
            F.col(name).eqNullSafe(F.col(f"previous_{name}")) for name in COUNT_COLUMNS
        )
        return self.read(since).select(
            *self.cells.schema.names,
            "previous_status",
            (~is_unchanged).alias("restated"),
        )
