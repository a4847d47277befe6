"""Streaming jobs that monitor the change feed for excessive costs and delivery delays."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from haulsight.changes.orders import DELIVERED, VERSION_COLUMNS, is_cancellation
from haulsight.changes.scorecard import StoredScorecard
from haulsight.functions.costs import healthy_cost, needs_sign_off
from haulsight.functions.dates import MICROS_PER_HOUR, utc_micros
from haulsight.functions.delivery import delay_days, is_delivered, is_in_transit
from haulsight.operators.joins import Lookup
from haulsight.operators.selection import latest_per_key
from haulsight.runtime import checkpoint
from haulsight.schemas import LANE
from haulsight.sources.batches import BatchTable, KeyedTable
from haulsight.streaming.base import (
    StreamJob,
    deduplicate_stream,
    deduplicate_within_batches,
)


class SameDayAlerts(StreamJob):
    """Appends Same Day orders that need sign-off to `alerts`, deduplicated by order ID, value and freight cost."""

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        # Add zero to normalize -0.0 to 0.0; the state store would treat them as different keys.
        amounts = {
            "order_value": F.col("order_value") + 0.0,
            "freight_cost": F.abs("freight_cost"),
        }
        flagged = (
            source.withColumns(amounts)
            .filter(~is_cancellation() & needs_sign_off())
            .select("order_id", *amounts)
        )
        alerts = deduplicate_stream(flagged, flagged.columns).withColumn(
            "excess_cost", F.col("freight_cost") - healthy_cost()
        )
        return {"alerts": self.append_to("alerts", alerts)}

    def read(self) -> DataFrame:
        return self.appended(
            "alerts",
            "order_id string, order_value double, freight_cost double, excess_cost double",
        )


class LiveScorecard(StreamJob):
    """Maintains a `StoredScorecard` from the change feed, retracting corrected and cancelled deliveries."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.scorecard = StoredScorecard(spark, f"{output}/scorecard")

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        return {"scorecard": source.writeStream.foreachBatch(self._apply)}

    def _apply(self, messages: DataFrame, batch_id: int) -> None:
        # Scorecard batch 0 is reserved for the optional initial load.
        self.scorecard.apply(messages, batch_id + 1)

    def read(self) -> DataFrame:
        return self.scorecard.read()


class OverdueOrders(StreamJob):
    """Tracks undelivered orders in `open_orders` and the feed's latest event date in `clock`.

    A streaming aggregate holds the latest state of each order, so stale out-of-order messages have no effect.
    An order becomes overdue once `clock` passes its promised delivery date, without its row being rewritten.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.clock = BatchTable(spark, f"{output}/clock", "today date")
        self.open_orders = KeyedTable(
            spark,
            f"{output}/open_orders",
            "order_id string, carrier string, promised_delivery_date date",
            ["order_id"],
        )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        is_closed = (is_cancellation() | ~is_in_transit()).alias("closed")
        order_states = source.select(
            "order_id", "carrier", "promised_delivery_date", is_closed, *VERSION_COLUMNS
        )
        latest_states = latest_per_key(order_states, ["order_id"], VERSION_COLUMNS)
        return {
            "open_orders": latest_states.writeStream.outputMode("update").foreachBatch(
                self._update
            )
        }

    def _update(self, order_states: DataFrame, batch_id: int) -> None:
        order_states = checkpoint(order_states)
        self.open_orders.upsert(batch_id, order_states, delete_where=F.col("closed"))
        event_dates = self.clock.read_last(before=batch_id).union(
            order_states.select(F.to_date("changed_at"))
        )
        self.clock.write(batch_id, event_dates.agg(F.max("today").alias("today")))

    def read(self) -> DataFrame:
        """Return the open orders whose promised delivery date is before the feed's latest event date."""
        next_batch_id = self.clock.next_batch()
        days_overdue = F.datediff(
            self.clock.read_last(before=next_batch_id).scalar(),
            "promised_delivery_date",
        )
        return (
            self.open_orders.read(before=next_batch_id)
            .withColumn("days_overdue", days_overdue)
            .filter("days_overdue > 0")
        )


def transmission_lag_hours() -> Column:
    """Return the hours from `changed_at` to `received_at`, which can be negative if the sender's clock is ahead."""
    return (utc_micros("received_at") - utc_micros("changed_at")) / MICROS_PER_HOUR


class LaneDelayWindows(StreamJob):
    """Aggregates deliveries and delays per lane over sliding windows of `days` days, one starting every midnight.

    Confirmations received more than `max_lag_hours` after their event time are routed to `set_aside`. All others
    are counted, however far ahead the sender's clock is: windows never close, and each batch increments the
    stored totals.

    Files must land in `received_at` order, within a tolerance of `landing_slack_hours`. Duplicates share that
    timestamp, so a watermark on it evicts deduplication state. With no tolerance set, files may land in any order
    and state is never evicted.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        days: int = 7,
        max_lag_hours: int = 72,
        landing_slack_hours: int | None = 168,
    ):
        super().__init__(spark, output)
        self.days = days
        self.max_lag_hours = max_lag_hours
        self.landing_slack_hours = landing_slack_hours
        self.windows = KeyedTable(
            spark,
            f"{output}/windows",
            "window_start date, origin_region string, destination_region string, "
            "deliveries long, late_deliveries long, delay_days long",
            keys=["window_start", *LANE],
        )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        confirmations = source.filter(
            (F.col("change_type") == DELIVERED) & is_delivered()
        )
        is_within_max_lag = transmission_lag_hours() <= self.max_lag_hours
        events = confirmations.filter(is_within_max_lag).select(
            "update_id",
            F.timestamp_micros(utc_micros("received_at")).alias("received"),
            F.to_date("changed_at").alias("day"),
            *LANE,
            delay_days().alias("delay"),
        )
        events = deduplicate_within_batches(events, ["update_id"])
        if self.landing_slack_hours:
            events = events.withWatermark(
                "received", f"{self.landing_slack_hours} hours"
            )
        return {
            "windows": events.dropDuplicates(
                ["update_id", "received"]
            ).writeStream.foreachBatch(self._add),
            "set_aside": self.append_to(
                "set_aside", confirmations.filter(~is_within_max_lag)
            ),
        }

    def _add(self, events: DataFrame, batch_id: int) -> None:
        window_start = F.date_sub("day", F.col("days_before")).alias("window_start")
        increments = (
            events.withColumn(
                "days_before", F.explode(F.sequence(F.lit(0), F.lit(self.days - 1)))
            )
            .groupBy(window_start, *LANE)
            .agg(
                F.count("*").alias("deliveries"),
                F.count_if(F.col("delay") > 0).alias("late_deliveries"),
                F.sum("delay").alias("delay_days"),
            )
        )
        self.windows.upsert(
            batch_id,
            self.windows.totals_with(batch_id, Lookup(increments, self.windows.keys)),
        )

    def set_aside(self) -> DataFrame:
        """Return the distinct late-arriving confirmations that were excluded from all windows."""
        return self.appended("set_aside", self.schema).distinct()

    def read(self) -> DataFrame:
        avg_delay = F.col("delay_days") / F.col("deliveries")
        return (
            self.windows.read()
            .withColumn("avg_delay_days", avg_delay)
            .drop("delay_days")
        )
