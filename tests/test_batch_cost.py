"""Tests that a small incremental batch scans only a small fraction of a large store."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from haulsight.changes.orders import OrderStore
from haulsight.changes.scorecard import StoredScorecard
from haulsight.schemas import SHIPMENT_COLUMNS, SHIPMENT_UPDATES
from haulsight.streaming.matching import DeliveryMatches
from tests.building import make_df, make_message, order, write_parquet_file
from tests.comparing import collect_tuples
from tests.measuring import count_records_read

NUM_STORED_ORDERS = 200_000
# Eight recent orders and two old ones.
UPDATED_ORDER_IDS = [
    f"O{number:07}"
    for number in (17, 90_000, *range(NUM_STORED_ORDERS - 800, NUM_STORED_ORDERS, 100))
]


@pytest.fixture(scope="module")
def many_bookings(spark):
    template_row = make_df(
        spark, [make_message(0, "booked", order(0))], SHIPMENT_UPDATES
    ).first()
    constant_cols = {
        field.name: F.lit(template_row[field.name] and str(template_row[field.name]))
        for field in SHIPMENT_UPDATES
    }
    id_cols = {"update_id": -F.col("id"), "order_id": F.format_string("O%07d", "id")}
    columns = (
        (constant_cols | id_cols)[field.name].cast(field.dataType).alias(field.name)
        for field in SHIPMENT_UPDATES
    )
    return spark.range(NUM_STORED_ORDERS).select(*columns)


def deliveries(batch_id: int) -> list[dict]:
    return [
        make_message(
            batch_id * 10 + n, "delivered", order(order_id, delay=batch_id), batch_id
        )
        for n, order_id in enumerate(UPDATED_ORDER_IDS)
    ]


def test_scorecard_avoids_full_scan_before_during_and_after_compaction(
    spark, many_bookings, tmp_path
):
    scorecard = StoredScorecard(spark, str(tmp_path))
    scorecard.orders.table.merge_every = scorecard.cells.merge_every = 2
    scorecard.create(many_bookings.select(*SHIPMENT_COLUMNS))

    for batch_id in (1, 2, 3):
        updates_df = make_df(spark, deliveries(batch_id), SHIPMENT_UPDATES)
        assert (
            0
            < count_records_read(spark, lambda: scorecard.apply(updates_df))
            < NUM_STORED_ORDERS / 20
        )

    assert collect_tuples(scorecard.read(), "total_orders", "on_time_orders") == [
        (NUM_STORED_ORDERS, NUM_STORED_ORDERS - 10)
    ]


def test_merge_avoids_full_scan_of_earlier_batches(spark, many_bookings, tmp_path):
    store = OrderStore(spark, str(tmp_path))
    store.table.merge_every = 2
    store.create(make_df(spark, [order("first")]))
    store.merge(many_bookings)
    store.merge(make_df(spark, deliveries(1), SHIPMENT_UPDATES))

    assert (
        0
        < count_records_read(
            spark, lambda: store.merge(make_df(spark, deliveries(2), SHIPMENT_UPDATES))
        )
        < NUM_STORED_ORDERS / 10
    )
    assert (
        store.read().filter(F.col("actual_delivery_date") == date(2025, 7, 8)).count()
        == 10
    )


def test_matching_avoids_full_scan_of_stored_bookings(spark, many_bookings, tmp_path):
    job = DeliveryMatches(spark, str(tmp_path / "output"))
    landing_dir = tmp_path / "landing"
    many_bookings.write.parquet(str(landing_dir / "bookings"))
    job.catch_up(str(landing_dir))
    write_parquet_file(
        landing_dir / "deliveries.parquet", deliveries(1), SHIPMENT_UPDATES
    )

    assert (
        0
        < count_records_read(spark, lambda: job.catch_up(str(landing_dir)))
        < NUM_STORED_ORDERS / 8
    )
    assert sorted(collect_tuples(job.read(), "order_id")) == [
        (order_id,) for order_id in UPDATED_ORDER_IDS
    ]
