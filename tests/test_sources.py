"""Test the readers and writers. The edge-case strings and malformed lines are synthetic test data."""

from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F
from haulsight.runtime import default_settings
from haulsight.schemas import EXPORT_LINES, SchemaError
from haulsight.sources import depot_files, tables
from haulsight.sources.batches import BatchTable, KeyedTable
from haulsight.sources.csv_files import write_csv
from haulsight.streaming.jobs import stream_ingest_exports
from tests.building import make_df, order
from tests.comparing import assert_same_rows, collect_tuples

EDGE_CASE_TEXTS = [
    "".join(parts)
    for parts in product(['"', ",", "\n", "\r", "\\", " ", "#", "é", "\t"], repeat=3)
]
EDGE_CASE_TEXTS += [
    "\0",
    "a\0b",
    '\0\0"',
    "\ufeffa",
    "a\u2028b",
    "\x85",
    "NULL",
    "NaN",
    "\\N",
    "long " * 2_000,
]
SAMPLE_CSV_LINE = "O1,2026-01-02,Standard,A,North,South,10.5,2,Retail,2026-01-07,,-3"


def test_csv_round_trip_preserves_special_characters_and_precision(spark, tmp_path):
    amounts = [0.1 + 0.2, 1e-300, -123456789012345.6, float("inf")]
    orders = [
        order(text, carrier=text, freight_cost=amounts[n % 4])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    path = str(tmp_path / "export")

    write_csv(make_df(spark, [order("earlier")]), path)
    write_csv(make_df(spark, orders), path)

    assert sorted(collect_tuples(tables.load_shipments(spark, path, "csv"))) == sorted(
        tuple(row.values()) for row in orders
    )


def test_string_and_timestamp_dates_require_coerce_dates(spark, tmp_path):
    mistyped_dates = {
        "order_date": F.lit("2025-07-01 23:30:00"),
        "promised_delivery_date": F.lit("2025-07-06 00:00:00").cast("timestamp_ntz"),
        "actual_delivery_date": F.lit("2025-07-06 00:30:00Z").cast("timestamp"),
    }
    make_df(spark, [order(1)]).withColumns(mistyped_dates).write.parquet(
        str(tmp_path / "orders")
    )

    with pytest.raises(SchemaError, match="order_date is string, not date"):
        tables.load_shipments(spark, str(tmp_path / "orders"))
    coerced_df = tables.load_shipments(
        spark, str(tmp_path / "orders"), coerce_dates=True
    )
    assert_same_rows(coerced_df, make_df(spark, [order(1)]))


def test_schema_error_lists_missing_and_mistyped_columns(spark, tmp_path):
    invalid_df = (
        make_df(spark, [order(1)])
        .drop("carrier")
        .withColumn("weight_kg", F.lit("heavy"))
    )
    invalid_df.write.parquet(str(tmp_path / "orders"))

    with pytest.raises(
        SchemaError, match="carrier is missing; weight_kg is string, not double"
    ):
        tables.load_shipments(spark, str(tmp_path / "orders"))


def test_depot_files_round_trip_preserves_names_and_lines(spark, tmp_path):
    file_names = ["a.csv", "", "_a b+c%20.csv", "~डिपो/*?" * 9]
    lines = [
        (name, n, text)
        for name in file_names
        for n, text in enumerate(["x", "", "a\rb\r", "c\nd", "x"])
    ]
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        depot_files.lay_out_files(
            make_df(spark, lines, EXPORT_LINES), str(tmp_path / "restored")
        )
    assert len(list(tmp_path.glob("restored/*/part-*"))) > len(file_names)
    (tmp_path / "sent 1+1%.csv").write_bytes(b"plain\r\n")

    result_df = depot_files.read_lines(
        spark.read, str(tmp_path), depot_files.CSV_LINE_END
    )

    assert_same_rows(
        result_df,
        [(name, text) for name, _, text in lines] + [("sent 1+1%.csv", "plain")],
    )


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    path = str(tmp_path / "facts")
    schema = "n int, month string"
    tables.write_partitioned(
        make_df(spark, [(1, "2026-01"), (2, "2026-02")], schema), path, "month"
    )

    stored_df = tables.write_partitioned(
        make_df(spark, [(3, "2026-02")], schema), path, "month", keep_others=True
    )

    assert_same_rows(stored_df, [(1, "2026-01"), (3, "2026-02")])


def test_uncommitted_batch_is_ignored_until_rewritten(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id long")
    table.write(0, spark.range(2))
    spark.range(5, 9).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(table.folder(1))
    assert_same_rows(table.read(), [(0,), (1,)])

    table.write(table.next_batch(), spark.range(5, 6))

    assert_same_rows(table.read(), [(0,), (1,), (5,)])


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key string, n int", ["key"], merge_every=2
    )
    snapshots = [{"a": 1, None: 1, "kept": 1}]
    table.create(make_df(spark, list(snapshots[0].items()), "key string, n int"))

    for changes in [{"a": 2, "b": 2}, {None: 0}, {"a": 0, None: 4}, {}, {"a": 6}]:
        table.upsert(
            table.next_batch(),
            make_df(spark, list(changes.items()), "key string, n int"),
            F.col("n") == 0,
        )
        snapshots.append({key: n for key, n in (snapshots[-1] | changes).items() if n})

    assert [
        dict(collect_tuples(table.read(before=batch + 1))) for batch in range(6)
    ] == snapshots
    assert table.superseded_folders() == [
        table.folders.folder(batch) for batch in (1, 2, 3)
    ]
