"""Test that stored tables minimize shuffles and preserve edge-case rows."""

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.changes.orders import OrderStore
from haulsight.changes.scorecard import StoredScorecard
from haulsight.schemas import SHIPMENT_COLUMNS, SHIPMENT_UPDATES
from tests.building import make_df, make_message, order
from tests.comparing import assert_same_rows, collect_tuples
from tests.measuring import shuffle_records_per_task

NUM_ORDERS = 20_000


def make_skewed_orders(spark: SparkSession, num_duplicates: int = 0) -> DataFrame:
    """Build `NUM_ORDERS` synthetic orders that differ only by ID, plus `num_duplicates` duplicates of the first."""
    ids_df = spark.range(-num_duplicates, NUM_ORDERS).select(
        F.format_string("O%07d", F.greatest("id", F.lit(0)))
    )
    return ids_df.toDF("order_id").crossJoin(
        make_df(spark, [order(0)]).drop("order_id")
    )


@pytest.mark.parametrize("hot_copies", [0, 3 * NUM_ORDERS])
def test_initial_load_shuffles_orders_once_and_skips_hot_key_duplicates(
    spark, tmp_path, hot_copies
):
    store = OrderStore(spark, str(tmp_path))

    assert (
        sum(
            shuffle_records_per_task(
                spark, lambda: store.create(make_skewed_orders(spark, hot_copies))
            )
        )
        < 1.1 * NUM_ORDERS
    )
    assert store.read().count() == NUM_ORDERS


@pytest.mark.parametrize("copies", [2, 40])
@pytest.mark.usefixtures("without_broadcasts")
def test_initial_load_drops_only_exact_duplicates(spark, tmp_path, copies):
    edge_cases = [
        order("a"),
        order("a", carrier=None),
        order("a", carrier=""),
        order(""),
        dict.fromkeys(SHIPMENT_COLUMNS),
    ]
    edge_cases += [
        order("b", freight_cost=cost) for cost in (-0.0, 0.0, None, float("nan"))
    ] + [order("c", weight_kg=-0.0)]
    orders_df = make_df(spark, edge_cases * copies)
    store = OrderStore(spark, str(tmp_path))

    store.create(orders_df)

    # Compare by repr so that NaN equals itself and -0.0 differs from 0.0.
    assert sorted(map(repr, collect_tuples(store.read(), *SHIPMENT_COLUMNS))) == sorted(
        map(repr, collect_tuples(orders_df.distinct()))
    )

    store.merge(
        make_df(
            spark,
            [
                make_message(1, "billed", order("a")),
                make_message(2, "cancelled", order("b")),
            ],
            SHIPMENT_UPDATES,
        )
    )

    expected = [("a", 1), ("", None), (None, None), ("c", None)]
    assert_same_rows(store.read().select("order_id", "last_update_id"), expected)


def test_initial_load_accepts_empty_input(spark, tmp_path):
    store = OrderStore(spark, str(tmp_path))

    store.create(make_df(spark, []))

    assert (store.table.next_batch(), store.read().count()) == (1, 0)


@pytest.mark.usefixtures("without_broadcasts")
def test_restatement_shuffles_each_cell_once(spark, tmp_path):
    scorecard = StoredScorecard(spark, str(tmp_path))
    scorecard.create(make_skewed_orders(spark).withColumn("carrier", F.col("order_id")))
    scorecard.apply(
        make_df(spark, [make_message(1, "delivered", order("new"))], SHIPMENT_UPDATES)
    )

    assert (
        sum(shuffle_records_per_task(spark, scorecard.restatement().collect))
        == NUM_ORDERS + 1
    )


def test_restatement_handles_missing_carriers_deletes_and_reinserts_across_compactions(
    spark, tmp_path
):
    scorecard = StoredScorecard(spark, str(tmp_path))
    scorecard.cells.merge_every = 2
    scorecard.create(
        make_df(
            spark,
            [
                order(n, carrier=name)
                for n, name in enumerate([None, "", "gone", "back"])
            ]
            * 2,
        )
    )

    def collect_restatement(since_batch: int) -> dict:
        rows = collect_tuples(
            scorecard.restatement(since_batch),
            "carrier",
            "status",
            "previous_status",
            "restated",
        )
        assert len(rows) == 4
        return {row[0]: row[1:] for row in rows}

    on_target = ("on_target", "on_target", False)
    warning = ("warning", "warning", False)
    assert collect_restatement(0) == dict.fromkeys(
        [None, "", "gone", "back"], on_target
    )

    for messages in [
        [
            make_message(1, "corrected", order(0, 1, carrier=None)),
            make_message(2, "cancelled", order(3)),
        ]
        * 2,
        [make_message(3, "cancelled", order(2))],
        [
            make_message(4, "booked", order(3, 1, carrier="back")),
            make_message(5, "booked", order(4, carrier="new")),
        ],
    ]:
        scorecard.apply(make_df(spark, messages, SHIPMENT_UPDATES))

    downgraded = ("warning", "on_target", True)
    inserted = ("on_target", None, True)
    reinserted = ("warning", None, True)
    assert collect_restatement(0) == {
        None: downgraded,
        "": on_target,
        "back": downgraded,
        "new": inserted,
    }
    assert (
        collect_restatement(1)
        == collect_restatement(2)
        == {None: warning, "": on_target, "back": reinserted, "new": inserted}
    )
    assert collect_restatement(3) == {
        None: warning,
        "": on_target,
        "back": warning,
        "new": on_target,
    }
