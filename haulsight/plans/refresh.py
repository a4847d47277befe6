"""Full batch refresh: clean the raw orders and publish a CSV export, the orders table, reports and dashboard data.

Overwrites the following in the output directory:

    freight_orders/    the cleaned orders, as the `freight_orders` table read by `published`
    cleaned_csv/       the same rows as CSV
    reports/<name>/    the eight standing reports
    headlines/         one headline per report
    panels/<name>/     the six dashboard datasets
    manifest/          the row count read back from each output

The manifest is truncated before any other write and populated last, so it lists outputs only when all are complete
and come from the same run. An interrupted run is safe to rerun: every output is overwritten, never appended to.
"""

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from haulsight.quality.audits import write_cleaned
from haulsight.quality.cleaning import OrderCleaner
from haulsight.reports.dashboard import publish_dashboard
from haulsight.reports.standing import STANDING_REPORTS, Report, headlines
from haulsight.runtime import concurrent_jobs
from haulsight.sources.csv_files import write_csv
from haulsight.sources.folders import is_subpath, scratch_folder
from haulsight.sources.tables import (
    CSV_FORMATS,
    ORDERS_TABLE,
    load_shipments,
    replace_table,
    write_parquet,
)

log = logging.getLogger(__name__)

CONTROL_TOTALS_SQL = """
SELECT
    date_format(trunc(order_date, 'month'), 'yyyy-MM') AS order_month,
    count(*) AS row_count,
    count(DISTINCT order_id) AS distinct_orders,
    count_if(actual_delivery_date IS NULL) AS in_transit,
    sum(order_value) AS total_order_value,
    sum(weight_kg) AS total_weight_kg,
    sum(freight_cost) AS total_freight_cost
FROM IDENTIFIER(:table)
GROUP BY trunc(order_date, 'month')
"""

_OUTPUT_FOLDERS = (
    ORDERS_TABLE,
    "cleaned_csv",
    "reports",
    "headlines",
    "panels",
    "manifest",
)

Outputs = Mapping[str, DataFrame]


def compute_control_totals(spark: SparkSession, table: str = ORDERS_TABLE) -> DataFrame:
    """Compute monthly counts and sums of an orders table, for reconciling a load with its source."""
    return spark.sql(CONTROL_TOTALS_SQL, args={"table": table})


def load_orders_table(
    raw: DataFrame, output: str, cleaner: OrderCleaner | None = None
) -> DataFrame:
    """Clean `raw`, log data quality metrics and overwrite the `freight_orders` table with the result."""
    write_cleaned(
        raw,
        cleaner or OrderCleaner.fit(raw),
        partial(replace_table, path=f"{output}/{ORDERS_TABLE}"),
    )
    return raw.sparkSession.table(ORDERS_TABLE)


def _build_manifest(outputs_by_kind: Mapping[str, Outputs]) -> DataFrame:
    counts = (
        df.selectExpr(
            f"'{kind}' AS kind", f"'{name}' AS output_name", "count(*) AS row_count"
        )
        for kind, outputs in outputs_by_kind.items()
        for name, df in outputs.items()
    )
    return reduce(DataFrame.union, counts)


def _publish_cleaned_csv(orders: DataFrame, output: str) -> Outputs:
    write_csv(orders, f"{output}/cleaned_csv")
    return {
        "cleaned_csv": load_shipments(
            orders.sparkSession, f"{output}/cleaned_csv", "csv"
        )
    }


def publish_headlines(reports: Mapping[Report, DataFrame], output: str) -> None:
    """Write and log the headline of each report."""
    for headline in write_parquet(headlines(reports), f"{output}/headlines").collect():
        log.info("%s: %s", headline["report"], headline["sentence"])


def _refresh(raw: DataFrame, output: str) -> DataFrame:
    write_parquet(
        _build_manifest({"table": {ORDERS_TABLE: raw}}).limit(0), f"{output}/manifest"
    )
    cleaner = OrderCleaner.fit(raw)
    orders = load_orders_table(raw, output, cleaner)
    with concurrent_jobs(raw.sparkSession) as submit:
        csv_future = submit(partial(_publish_cleaned_csv, orders, output))
        report_futures = {
            report: submit(partial(report.publish, orders, f"{output}/reports"))
            for report in STANDING_REPORTS
        }

        def wait_for_report(report: Report) -> DataFrame:
            return report_futures[report].result()

        headlines_future = submit(
            lambda: publish_headlines(
                {report: wait_for_report(report) for report in report_futures}, output
            )
        )
        panels = publish_dashboard(
            orders, wait_for_report, f"{output}/panels", cleaner.fitted_rows()
        )
    headlines_future.result()
    outputs_by_kind = {
        "file": csv_future.result(),
        "table": {ORDERS_TABLE: orders},
        "report": {report.name: wait_for_report(report) for report in report_futures},
        "panel": {panel.name: df for panel, df in panels.items()},
    }
    return write_parquet(
        _build_manifest(outputs_by_kind).coalesce(1), f"{output}/manifest"
    )


def full_refresh(
    spark: SparkSession,
    source_path: str,
    output: str,
    file_format: str = "parquet",
    coerce_dates: bool = False,
) -> DataFrame:
    """Clean the raw orders at `source_path` once, publish all outputs and return the manifest."""
    if any(
        is_subpath(spark, source_path, f"{output}/{folder}")
        for folder in _OUTPUT_FOLDERS
    ):
        raise ValueError(
            f"{source_path} is one of the outputs, and would be replaced while it is read"
        )
    raw = load_shipments(spark, source_path, file_format, coerce_dates)
    if file_format not in CSV_FORMATS and not coerce_dates:
        return _refresh(raw, output)
    # Stage the input as Parquet so that text is parsed only once and invalid values fail before any output is modified.
    with scratch_folder(spark, "parsed_orders") as temp_dir:
        return _refresh(write_parquet(raw, temp_dir), output)
