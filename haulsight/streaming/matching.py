"""Streaming interval join of delivery confirmations to their bookings.

Spark's stream-stream join sends all of an order's messages to one task and needs a watermark to evict state.
Here either side may arrive arbitrarily late and one order may be a hot key. Events are therefore stored in a
table sorted by order, and each batch is matched to the stored events for its orders with a salted join.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from haulsight.changes.orders import BOOKED, DELIVERED
from haulsight.functions.dates import MICROS_PER_HOUR, utc_micros
from haulsight.operators.joins import Lookup, salted_join
from haulsight.runtime import checkpoint
from haulsight.sources.batches import BatchTable, KeyedTable
from haulsight.streaming.base import StreamJob, deduplicate_stream


class DeliveryMatches(StreamJob):
    """Joins each booking to its order's deliveries within the next `max_hours` and appends the matches to `pairs`."""

    def __init__(self, spark: SparkSession, output: str, max_hours: int = 720):
        super().__init__(spark, output)
        self.max_micros = max_hours * MICROS_PER_HOUR
        # `day` is the promised delivery date for bookings and the actual delivery date for deliveries.
        self.halves = KeyedTable(
            spark,
            f"{output}/halves",
            "update_id long, order_id string, is_booking boolean, micros long, carrier string, day date",
            keys=["order_id", "update_id"],
        )
        self.pairs = BatchTable(
            spark,
            f"{output}/pairs",
            "booked_update_id long, delivered_update_id long, order_id string, carrier string, "
            "cycle_hours double, on_time boolean",
        )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        is_booking = F.col("change_type") == BOOKED
        events = source.filter(F.col("change_type").isin(BOOKED, DELIVERED)).select(
            "update_id",
            "order_id",
            is_booking.alias("is_booking"),
            utc_micros("changed_at").alias("micros"),
            "carrier",
            F.when(is_booking, F.col("promised_delivery_date"))
            .otherwise(F.col("actual_delivery_date"))
            .alias("day"),
        )
        return {
            "pairs": deduplicate_stream(events, ["update_id"]).writeStream.foreachBatch(
                self._match
            )
        }

    def _match(self, events: DataFrame, batch_id: int) -> None:
        new_events = checkpoint(events)
        self.halves.upsert(batch_id, new_events)
        # Leave this batch's deliveries off the lookup side so a pair within the batch matches only once.
        lookup_events = new_events.filter("is_booking").union(
            self._within_reach(new_events, batch_id)
        )
        self.pairs.write(batch_id, self._pairs(new_events, checkpoint(lookup_events)))

    def _within_reach(self, new_events: DataFrame, batch_id: int) -> DataFrame:
        """Read earlier batches' events for the orders in `new_events`, pruned to the time range that could match."""
        time_ranges = new_events.groupBy("order_id").agg(
            F.min("micros").alias("first"), F.max("micros").alias("last")
        )
        lookup = Lookup(
            time_ranges,
            ["order_id"],
            low=F.min("first") - self.max_micros,
            high=F.max("last") + self.max_micros,
        )
        stored_events = self.halves.read(before=batch_id, only=lookup)
        return stored_events.filter(
            F.col("micros").between(lookup.measures["low"], lookup.measures["high"])
        )

    def _pairs(self, probe_events: DataFrame, lookup_events: DataFrame) -> DataFrame:
        """Range join on time bins of width `max_micros`, so each event probes only its own bin and an adjacent one."""
        time_bin = F.floor(F.col("micros") / self.max_micros)
        adjacent_bin = time_bin + F.when(F.col("is_booking"), 1).otherwise(-1)
        candidates = salted_join(
            probe_events.select(
                "order_id",
                (~F.col("is_booking")).alias("is_booking"),
                F.explode(F.array(time_bin, adjacent_bin)).alias("period"),
                F.struct("*").alias("seeker"),
            ),
            lookup_events.select(
                "order_id",
                "is_booking",
                time_bin.alias("period"),
                F.struct("*").alias("partner"),
            ),
            ["order_id", "is_booking", "period"],
        )

        def select_event(is_booking: bool) -> Column:
            return F.when(
                F.col("is_booking") == is_booking, F.col("partner")
            ).otherwise(F.col("seeker"))

        booking = select_event(True)
        delivery = select_event(False)
        cycle_micros = delivery["micros"] - booking["micros"]
        return candidates.filter(cycle_micros.between(0, self.max_micros)).select(
            booking["update_id"].alias("booked_update_id"),
            delivery["update_id"].alias("delivered_update_id"),
            "order_id",
            delivery["carrier"].alias("carrier"),
            (cycle_micros / MICROS_PER_HOUR).alias("cycle_hours"),
            (delivery["day"] <= booking["day"]).alias("on_time"),
        )

    def read(self) -> DataFrame:
        return self.pairs.read()
