"""Tests for the six cleaning rules and the standing reports, using a dataset small enough to verify by hand."""

import logging
from datetime import date

import pytest

from haulsight.quality import audits
from haulsight.quality.cleaning import REPAIRABLE_COLUMNS, OrderCleaner, clean_orders
from haulsight.reports import standing
from haulsight.sources.tables import load_shipments, raw_shipments
from tests.building import make_df, order
from tests.comparing import assert_same_rows, collect_tuples

# Synthetic orders, each exercising a boundary value, a tie or a fallback.
EDGE_CASES = """\
order_id,order_date,shipping_mode,carrier,origin_region,destination_region,order_value,weight_kg,\
customer_segment,promised_delivery_date,actual_delivery_date,freight_cost
row1,2025-07-01,Standard,A,West,East,100000,100,Retail,2025-07-06,2025-07-06,1000
row2,2025-07-10,Standard,A,West,East,50000,200,Pharma,2025-07-15,2025-07-19,-3000
row3,2025-08-01,Standard,A,East,West,200000,3000000,,2025-08-06,2025-08-04,-5000000
row4,2025-08-05,Standard,A,West,Hill,100000,400,Retail,2025-08-10,,
row5,2025-08-10,Standard,A,West,Hill,100000,50,Retail,2025-08-15,2025-07-20,900000
row6,2025-10-01,Express,A,North,South,500000,50000,Pharma,2025-10-03,2025-10-05,1000000
row7,2025-12-01,Same Day,A,Hill,Hill,40000,,Automotive,2025-12-01,2025-12-01,2500000
row8,2025-07-15,Freight/LTL,B,Hill,Bay,0,600,Manufacturing,2025-07-23,2025-07-20,
row9,2025-07-20,Same Day,B,South,East,80000,700,Automotive,2025-07-20,2025-07-21,8000
"""
EXPECTED_REPAIRED_ROWS = [
    ("row1", "Retail", 100.0, 1_000.0),
    ("row2", "Pharma", 200.0, 3_000.0),
    ("row3", "Automotive", 500.0, 2_000.0),
    ("row4", "Retail", 400.0, 2_000.0),
    ("row6", "Pharma", 50_000.0, 1_000_000.0),
    ("row7", "Automotive", None, 5_500.0),
    ("row8", "Manufacturing", 600.0, 4_250.0),
    ("row9", "Automotive", 700.0, 8_000.0),
]


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("edge") / "orders.csv"
    path.write_text(EDGE_CASES)
    return load_shipments(spark, str(path), "csv")


@pytest.fixture(scope="module")
def cleaner(raw):
    return OrderCleaner.fit(raw)


def test_repairs_missing_and_invalid_values(raw, cleaner):
    assert_same_rows(
        cleaner.transform(raw).select("order_id", *REPAIRABLE_COLUMNS),
        EXPECTED_REPAIRED_ROWS,
    )


def test_cleaner_applies_same_repairs_after_save_and_load(
    spark, raw, cleaner, tmp_path
):
    assert not OrderCleaner.is_saved(spark, str(tmp_path))
    cleaner.save(spark, str(tmp_path))

    assert_same_rows(
        OrderCleaner.load(spark, str(tmp_path))
        .transform(raw)
        .select("order_id", *REPAIRABLE_COLUMNS),
        EXPECTED_REPAIRED_ROWS,
    )


def test_drops_unselected_repairable_columns(raw, cleaner):
    assert set(REPAIRABLE_COLUMNS) & set(
        cleaner.limited_to(["weight_kg"]).transform(raw).columns
    ) == {"weight_kg"}


def test_write_cleaned_logs_row_null_and_violation_counts(raw, cleaner, caplog):
    with caplog.at_level(logging.INFO, "haulsight"):
        audits.write_cleaned(raw, cleaner, lambda cleaned_df: cleaned_df.collect())

    input_log, violations_log, output_log = caplog.messages
    assert "9 rows" in input_log and "'freight_cost': 2" in input_log
    assert (
        "'delivered_before_order': 1" in violations_log
        and "'extreme_cost': 2" in violations_log
    )
    assert (
        "8 rows" in output_log
        and "'freight_cost': 0" in output_log
        and "'actual_delivery_date': 1" in output_log
    )


@pytest.mark.parametrize(
    ("report", "columns", "expected"),
    [
        (standing.OTD_BY_CARRIER, (), [("A", 5, 3, 60.0), ("B", 2, 1, 50.0)]),
        (
            standing.COST_BY_CARRIER,
            (),
            [("A", 37.29, 168_916.67), ("B", 10.0, 6_125.0)],
        ),
        (
            standing.MONTHLY_TREND,
            ("total_orders", "avg_delay_days"),
            [(4, 0.5), (2, -2.0), (1, 2.0), (1, 0.0)],
        ),
        (
            standing.WORST_LANES,
            ("origin_region", "delay_rank"),
            [("North", 1), ("West", 1), ("South", 3), ("Hill", 4), ("East", 5)],
        ),
        (
            standing.CARRIER_ROLLING_DELAY,
            ("rolling_3m_avg_delay",),
            [(2.0,), (0.0,), (0.67,), (0.0,), (-1.0,)],
        ),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_standing_reports_return_expected_rows_in_order(
    raw, cleaner, report, columns, expected
):
    assert collect_tuples(report.run(cleaner.transform(raw)), *columns) == expected


@pytest.mark.parametrize(
    ("bills", "expected"),
    [
        ([("A", None), ("A", 5e6)], [None, None]),
        ([(None, None), (None, 5e6), ("A", 10.0)], [None, 5e6, 10.0]),
        ([(None, 2e6), (None, 4e6), ("A", None), ("B", 9e6)], [2e6, 4e6, 3e6, 3e6]),
        (
            [
                ("A", 10.0),
                ("A", 5e6),
                ("A", 5e6),
                ("B", 90.0),
                ("B", 80.0),
                ("C", None),
            ],
            [10.0] * 3 + [90.0, 80.0, 10.0],
        ),
    ],
    ids=[
        "no valid bill",
        "unknown carrier",
        "only unrepairable bills",
        "repairs move the overall median",
    ],
)
def test_freight_cost_imputation_fallbacks(spark, bills, expected):
    orders_df = make_df(
        spark,
        [
            order(n, carrier=carrier, freight_cost=cost)
            for n, (carrier, cost) in enumerate(bills)
        ],
    )

    cleaned_df = clean_orders(orders_df, ["freight_cost"]).orderBy("order_id")

    assert [cost for (cost,) in collect_tuples(cleaned_df, "freight_cost")] == expected


def test_cleaning_is_partition_independent_and_idempotent(spark, awkward_dir):
    raw = raw_shipments(spark, awkward_dir)
    cleaned_df = clean_orders(raw)

    assert_same_rows(clean_orders(raw.repartition(5, "order_date")), cleaned_df)
    assert_same_rows(clean_orders(cleaned_df), cleaned_df)


def test_exact_halves_are_rounded_away_from_zero(spark):
    delay_sign_by_month = {date(2025, 7, 1): 1, date(2025, 8, 1): -1}
    orders = [
        order(f"{day}{n}", sign * (n < 23), day)
        for day, sign in delay_sign_by_month.items()
        for n in range(40)
    ]

    assert collect_tuples(
        standing.MONTHLY_TREND.run(make_df(spark, orders)), "avg_delay_days"
    ) == [(0.58,), (-0.58,)]
