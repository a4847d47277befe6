"""Test the physical plan properties that determine how jobs perform on a cluster."""

import re

import pytest

from haulsight import runtime
from haulsight.catalog import all_jobs
from haulsight.sources.tables import raw_shipments

JOBS = all_jobs()


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(name: str) -> str:
        JOBS[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (Scan parquet|\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("clean_shipments", 0),
        ("same_day_guardrail", 0),
        ("update_where", 0),
        ("violation_counts", 1),
        ("otd_scorecard", 1),
        ("worst_lanes", 1),
        ("freight_bill_audit", 1),
        ("delay_box_stats", 2),
        ("contract_warning_streaks", 2),
        ("carrier_lane_otd", 2),
        ("lane_month_over_month", 2),
        ("kpi_cube", 2),
    ],
)
def test_job_scans_orders_once_without_python_udfs(plan_of, name, shuffles):
    plan = plan_of(name)
    operators = parse_plan_operators(plan)
    scanned_tables = re.findall(r"^Location: .*/(\w+)\.parquet", plan, re.MULTILINE)

    assert "raw_shipments" in scanned_tables and operators.count("Scan parquet") == len(
        set(scanned_tables)
    )
    assert operators.count("Exchange") == shuffles
    assert not [
        op
        for op in operators
        if re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", op)
    ]


def test_report_prunes_columns_and_pushes_down_filters(plan_of):
    plan = plan_of("otd_by_carrier")

    assert (
        "struct<order_date:date,carrier:string,promised_delivery_date:date,actual_delivery_date:date>"
        in plan
    )
    assert re.search(r"PushedFilters: .*IsNotNull\(actual_delivery_date\)", plan)


def test_filter_on_cleaned_orders_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*EqualTo\(shipping_mode,Same Day\)",
        plan_of("same_day_guardrail"),
    )


def test_output_dir_defaults_to_session_checkpoint_dir(spark):
    assert runtime.resolve_output_dir(spark, None, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_shared_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(runtime, "SHARED_FOLDER_SETTING", "spark.unset.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")

    with pytest.raises(RuntimeError, match="all executors share"):
        runtime.get_shared_dir(spark)
