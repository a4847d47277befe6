"""Random edge-case tables with many ties, nulls, duplicates, boundary values and hot keys.

All data here, including the malformed CSV lines, is synthetic.
"""

import csv
import io
import math
from datetime import date, timedelta
from random import Random

from haulsight.schemas import SHIPMENT_COLUMNS
from tests.building import make_message

MODES = (
    ["Standard"] * 6
    + ["Express"] * 6
    + ["Same Day"] * 3
    + ["same day", "Barge", "", None]
)
CARRIERS = (
    ["A"] * 6
    + ["B"] * 4
    + ["C"] * 3
    + ["a", "A ", 'Öl, "Fast"', "～", "\U0001f69a", "", None]
)
REGIONS = (
    ["North"] * 7
    + ["South"] * 6
    + ["East"] * 3
    + ["north", "West", "Dock 4,\nBack\\Lane.", "", None]
)
SEGMENTS = [
    "Manufacturing",
    "Manufacturing",
    "Retail",
    "Retail",
    "Pharma",
    "Toys",
    "",
    None,
]
ORDER_VALUES = [None, math.nan, 0.0, -0.0, -5_000.0, 80_000.0, 1_234.7]
WEIGHTS = [None, math.nan, 0.0, -3.0, 50_000.0, 50_000.01, 4e6]
COSTS = [None, math.nan, 0.0, -750.0, 8_000.0, 123.47, 1e6, -1e6, 1_000_000.01, -3e6]
EDGE_CASE_FIELDS = [
    "",
    "2026-02-30",
    "2026-03-01 23:59:59",
    "2026-03-01 24:00:00",
    "2026-3-01",
    "1e3",
    "5.",
    " 5",
    "٥",
    "-0",
]
SERVICE_LEVELS = [("Standard", 5), ("Express", 2), ("Same Day", 0), ("Unused", 9)]
RATE_CARDS = [
    ("Standard", 1.5, 0.002, None),
    ("Express", 3.0, 0.004, 50.0),
    ("Same Day", 40.0, 6.0, 5_000.0),
]
PENALTY_TERMS = [
    ("Standard", 0.5, 4.0),
    ("Same Day", 2.5, 10.0),
    ("Barge", 0.0, 0.0),
    ("Unused", 1.0, 1.0),
]
SEGMENT_MARGINS = [
    ("Manufacturing", 24.0),
    ("Retail", 20.0),
    ("Toys", 0.0),
    ("Unused", 50.0),
]
LANE_DISTANCES = [
    ("North", "South", 900),
    ("South", "North", 1_100),
    ("East", "North", 300),
    ("East", "South", 400),
    ("North", "North", 7),
    ("West", "East", 0),
    ("East", "West", 250),
    ("Island", "Reef", 20),
]


def _random_amount(rng: Random, edge_cases: list, max_value: float) -> float | None:
    return (
        rng.choice(edge_cases)
        if rng.random() < 0.3
        else round(rng.uniform(1, max_value), 2)
    )


def _random_order(rng: Random, order_id: str) -> dict:
    order_date = date(2025, 5, 20) + timedelta(rng.randrange(430))
    promised_date = order_date + timedelta(rng.choice([0, 2, 2, 5, 5, 5, 9, -2]))
    delay = rng.choice([None, None, -30, -2, -1, 0, 0, 0, 0, 0, 1, 1, 3, 40])
    row = {
        "order_id": order_id,
        "order_date": order_date,
        "shipping_mode": rng.choice(MODES),
        "carrier": rng.choice(CARRIERS),
        "origin_region": rng.choice(REGIONS),
        "destination_region": rng.choice(REGIONS),
        "order_value": _random_amount(rng, ORDER_VALUES, 300_000),
        "weight_kg": _random_amount(rng, WEIGHTS, 9_000),
        "customer_segment": rng.choice(SEGMENTS),
        "promised_delivery_date": promised_date,
        "actual_delivery_date": (
            None if delay is None else promised_date + timedelta(delay)
        ),
        "freight_cost": _random_amount(rng, COSTS, 40_000),
    }
    edge_case_carriers = [
        {"carrier": "Never Bills", "freight_cost": None},
        {"carrier": "Absurd Bills", "freight_cost": rng.choice([None, 7e6])},
        {"carrier": "Never Arrives", "actual_delivery_date": None},
    ]
    return row | (rng.choice(edge_case_carriers) if rng.random() < 0.06 else {})


def _add_duplicates_and_skew(rng: Random, rows: list[dict]) -> list[dict]:
    """Duplicate 10% of the rows, repeat one row to fill about a third of the table, and randomize the order."""
    skewed_rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
    return rng.sample(skewed_rows, len(skewed_rows))


def _random_messages(rng: Random, count: int) -> list[dict]:
    change_types = [
        "booked",
        "booked",
        "delivered",
        "delivered",
        "billed",
        "corrected",
        "cancelled",
        "Cancelled",
    ]
    return [
        make_message(
            update_id,
            rng.choice(change_types),
            _random_order(
                rng, f"O{0 if rng.random() < 0.33 else rng.randrange(count) // 3 * 5}"
            ),
            hour=rng.choice(
                [0, 12, 36, 720, 720.001, 732, 1_440, rng.uniform(0, 1_700)]
            ),
            lag=rng.choice([0, 0.5, 5, 72, 72.001, 400, -130]),
        )
        for update_id in range(count)
    ]


def _random_export_line(rng: Random, row: dict) -> str:
    fields = [
        "" if row[name] is None else str(row[name]).replace("nan", "NaN")
        for name in SHIPMENT_COLUMNS
    ]
    if rng.random() < 0.3:
        fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_FIELDS)
    buffer = io.StringIO()
    csv.writer(
        buffer,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        lineterminator="",
    ).writerow(fields)
    line = buffer.getvalue().replace("\n", " ")
    malformed_lines = [
        "",
        " ",
        ",".join(SHIPMENT_COLUMNS),
        line[:-25],
        f"{line},",
        f'"{line}',
        f'{line}"',
        f'x"y{line}',
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.15 else line


def _random_export_lines(rng: Random, orders: list[dict]) -> list[tuple]:
    lines = [("only header.csv", 1, ",".join(SHIPMENT_COLUMNS))]
    for file_name in ("a.csv", "B+1 100%.csv", "_hidden.csv", "डिपो/2.csv"):
        new_orders = [
            _random_order(rng, f"N{rng.randrange(40)}")
            for _ in range(len(orders) // 12)
        ]
        rows = rng.sample(orders, len(orders) // 12) + new_orders
        csv_lines = [
            ",".join(SHIPMENT_COLUMNS),
            *(_random_export_line(rng, row) for row in rows),
        ]
        lines += [
            (file_name, line_number, text)
            for line_number, text in enumerate(csv_lines, start=1)
        ]
    return lines


def _random_commitments(rng: Random, count: int) -> list[tuple]:
    capacities = [None, 0, -5, 10, 20, 30]
    return [
        (index, rng.choice(CARRIERS), date(2026, 7, 1), rng.choice(capacities))
        for index in range(count)
    ]


def generate_edge_case_tables(seed: int, num_orders: int = 900) -> dict[str, list]:
    """Generate all input tables based on `num_orders` distinct orders."""
    rng = Random(seed)
    orders = [_random_order(rng, f"O{index}") for index in range(num_orders)]
    bookings = [
        _random_order(rng, "")
        | {"booking_no": index**3, "shift_days": rng.choice([None, None, 0, 3, -1, -9])}
        for index in range(num_orders // 3)
    ]
    return {
        "raw_shipments": _add_duplicates_and_skew(rng, orders),
        "shipment_updates": _add_duplicates_and_skew(
            rng, _random_messages(rng, num_orders * 2 // 3)
        ),
        "export_lines": _random_export_lines(rng, orders),
        "bookings": _add_duplicates_and_skew(rng, bookings),
        "lane_distances": LANE_DISTANCES,
        "service_levels": SERVICE_LEVELS,
        "rate_cards": RATE_CARDS,
        "carrier_capacity": _add_duplicates_and_skew(
            rng, _random_commitments(rng, num_orders // 10)
        ),
        "penalty_terms": PENALTY_TERMS,
        "segment_margins": SEGMENT_MARGINS,
    }
