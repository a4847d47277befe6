"""The eight standing reports. Each is a Spark SQL file in `standing_sql/` that queries the cleaned order totals."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from importlib.resources import files

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulsight.functions.costs import cost_ratio_pct
from haulsight.functions.dates import month_label, month_start
from haulsight.functions.delivery import delay_days, is_on_time
from haulsight.functions.numbers import round2
from haulsight.operators.ordering import with_position
from haulsight.operators.selection import ascending_order, best_and_worst
from haulsight.reports.totals import cost_totals, delivery_totals, aggregate_totals
from haulsight.runtime import checkpoint, run_concurrently
from haulsight.schemas import LANE
from haulsight.sources.tables import write_parquet

LABEL_COLUMNS = ("label_1", "label_2")


def run_sql(
    orders: DataFrame, statement: str, table_name: str = "freight_orders"
) -> DataFrame:
    """Run a Spark SQL query with `orders` bound to `table_name`, shadowing any catalog table of that name."""
    query = statement.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    return orders.sparkSession.sql(
        f"WITH {table_name} AS (TABLE {{orders}}) ({query}\n)", orders=orders
    )


@dataclass(frozen=True)
class Report:
    """The definition of a standing report and its presentation.

    `labels` are the key columns and `value` is the primary metric. Rows are sorted ascending by the SQL
    expression `order`, then by their labels. The `headline` template is filled with the labels and
    `headline_value` of the row with the highest `headline_by`; both fields default to `value`. The optional
    `laggard` template describes the lowest row. `repairs` lists the columns that must be cleaned first.

    With `summed=True`, methods take the `aggregate_totals` output for the report's labels instead of orders.
    """

    name: str
    labels: tuple[str, ...]
    value: str
    headline: str
    order: str = "NULL"
    headline_by: str | None = None
    headline_value: str | None = None
    laggard: str | None = None
    repairs: tuple[str, ...] = ()

    def rows(self, orders: DataFrame, summed: bool = False) -> DataFrame:
        """Run the report query and return its rows unsorted."""
        statement = (
            files(__package__) / "standing_sql" / f"{self.name}.sql"
        ).read_text("utf-8")
        compute_totals = (
            cost_totals if "freight_cost" in self.repairs else delivery_totals
        )
        return run_sql(
            orders if summed else compute_totals(orders), statement, "order_totals"
        )

    def in_order(self, df: DataFrame) -> DataFrame:
        """Sort report rows by `order`, then by their labels."""
        return df.orderBy(
            F.expr(self.order).asc_nulls_last(), *ascending_order(*self.labels)
        )

    def run(self, orders: DataFrame, summed: bool = False) -> DataFrame:
        """Run the report query and return its rows sorted."""
        return self.in_order(self.rows(orders, summed))

    def publish(self, orders: DataFrame, path: str, summed: bool = False) -> DataFrame:
        """Write the sorted report to `<path>/<name>` as Parquet and return the stored result."""
        return write_parquet(self.run(orders, summed), f"{path}/{self.name}")

    def in_common_form(self, df: DataFrame) -> DataFrame:
        """Project report rows onto the schema shared by all reports."""
        metric_exprs = {
            "value": self.value,
            "sort_key": self.order,
            "headline_by": self.headline_by or self.value,
            "headline_value": self.headline_value or self.value,
        }
        return df.selectExpr(
            f"'{self.name}' AS report",
            *(
                f"string({column}) AS {label}"
                for label, column in zip(LABEL_COLUMNS, (*self.labels, "NULL"))
            ),
            *(
                f"double({expression}) AS {name}"
                for name, expression in metric_exprs.items()
            ),
        )


OTD_BY_CARRIER = Report(
    "otd_by_carrier",
    labels=("carrier",),
    value="on_time_percentage",
    order="-on_time_percentage",
    headline="Carrier %1$s has the highest on-time rate, %3$s%%.",
    laggard="Carrier %1$s has the lowest on-time rate, %3$s%%.",
)
OTD_BY_MODE = Report(
    "otd_by_mode",
    labels=("shipping_mode",),
    value="on_time_percentage",
    order="-on_time_percentage",
    headline="Mode %1$s has the highest on-time rate, %3$s%%.",
    laggard="Mode %1$s has the lowest on-time rate, %3$s%%.",
)
LANE_DELAY = Report(
    "lane_delay",
    labels=LANE,
    value="avg_delay_days",
    order="-avg_delay_days",
    headline="The lane from %1$s to %2$s has the highest mean delay, %3$s days.",
)
COST_BY_CARRIER = Report(
    "cost_by_carrier",
    labels=("carrier",),
    value="avg_freight_cost_pct",
    order="-avg_freight_cost_pct",
    headline="Carrier %1$s bills the most relative to order value, %3$s%% on average.",
    repairs=("freight_cost",),
)
MONTHLY_TREND = Report(
    "monthly_trend",
    labels=("order_month",),
    value="avg_delay_days",
    headline="The busiest month was %1$s, with %3$s orders.",
    headline_by="total_orders",
    headline_value="total_orders",
)
WORST_LANES = Report(
    "worst_lanes",
    labels=LANE,
    value="avg_delay_days",
    order="delay_rank",
    headline="The lane from %1$s to %2$s heads the worst lanes, with a mean delay of %3$s days.",
    headline_by="-delay_rank",
)
CARRIER_ROLLING_DELAY = Report(
    "carrier_rolling_delay",
    labels=("carrier", "order_month"),
    value="rolling_3m_avg_delay",
    headline="Carrier %1$s reached the highest three-month mean delay, %3$s days, in %2$s.",
)
COST_BY_SEGMENT = Report(
    "cost_by_segment",
    labels=("customer_segment",),
    value="avg_freight_cost_pct",
    order="-avg_freight_cost_pct",
    headline="Segment %1$s pays the most for freight relative to order value, %3$s%% on average.",
    repairs=("customer_segment", "freight_cost"),
)
STANDING_REPORTS = (
    OTD_BY_CARRIER,
    OTD_BY_MODE,
    LANE_DELAY,
    COST_BY_CARRIER,
    MONTHLY_TREND,
    WORST_LANES,
    CARRIER_ROLLING_DELAY,
    COST_BY_SEGMENT,
)


def publish_reports(orders: DataFrame, path: str) -> dict[Report, DataFrame]:
    """Publish all reports concurrently under `path`, scanning the orders once."""
    totals = aggregate_totals(orders, [report.labels for report in STANDING_REPORTS])
    writes = (
        partial(report.publish, totals[report.labels], path, summed=True)
        for report in STANDING_REPORTS
    )
    return dict(zip(STANDING_REPORTS, run_concurrently(orders.sparkSession, writes)))


def compute_headline_metrics(cleaned_orders: DataFrame) -> dict[Report, DataFrame]:
    """Compute the metrics that `headlines` needs for each report, scanning the orders once."""
    groupings = list(dict.fromkeys(report.labels for report in STANDING_REPORTS))
    keys = list(dict.fromkeys(label for labels in groupings for label in labels))
    aggregates = checkpoint(
        cleaned_orders.withColumn("order_month", month_start())
        .groupingSets(groupings, *keys)
        .agg(
            F.concat_ws(
                " ", *(F.when(F.grouping(key) == 0, key) for key in sorted(keys))
            ).alias("labels"),
            F.count("*").alias("total_orders"),
            round2(F.avg(is_on_time().cast("int") * 100)).alias("on_time_percentage"),
            round2(F.avg(cost_ratio_pct())).alias("avg_freight_cost_pct"),
            F.avg(delay_days()).alias("delay"),
        )
    )
    # Months without deliveries have a null delay. Partition them separately to exclude them from the rolling window.
    rolling_window = (
        Window.partitionBy("carrier", F.isnull("delay"))
        .orderBy("order_month")
        .rowsBetween(-2, 0)
    )
    delay_metrics = {
        "avg_delay_days": round2("delay"),
        "rolling_3m_avg_delay": round2(F.avg("delay").over(rolling_window)),
        # Only the relative order matters here, so the negated delay serves as the rank.
        "delay_rank": -F.col("delay"),
    }
    labelled_df = aggregates.withColumn("order_month", month_label("order_month"))
    return {
        report: labelled_df.filter(
            F.col("labels") == " ".join(sorted(report.labels))
        ).withColumns(delay_metrics)
        for report in STANDING_REPORTS
    }


def _union_reports(results: Mapping[Report, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union, (report.in_common_form(df) for report, df in results.items())
    )


def build_overview(results: Mapping[Report, DataFrame]) -> DataFrame:
    """Combine reports into one table with each row's `position`, labels and primary `value`."""
    numbered_df = with_position(
        checkpoint(_union_reports(results)),
        ascending_order("sort_key", *LABEL_COLUMNS),
        ["report"],
    )
    return numbered_df.select("report", "position", *LABEL_COLUMNS, "value")


def headlines(results: Mapping[Report, DataFrame]) -> DataFrame:
    """Format each report's key findings as sentences that state the metrics without implying a cause."""
    templates = {f"{report.name} highest": report.headline for report in results}
    templates |= {
        f"{report.name} lowest": report.laggard for report in results if report.laggard
    }
    template_map = F.create_map(
        *(F.lit(text) for entry in templates.items() for text in entry)
    )
    return (
        best_and_worst(
            _union_reports(results), "headline_by", LABEL_COLUMNS, within=["report"]
        )
        .withColumn(
            "wording",
            F.try_element_at(template_map, F.concat_ws(" ", "report", "role")),
        )
        .filter(F.isnotnull("wording"))
        .select(
            "report",
            "role",
            *LABEL_COLUMNS,
            F.col("headline_value").alias("value"),
            F.printf(
                "wording",
                *(F.coalesce(label, F.lit("(unknown)")) for label in LABEL_COLUMNS),
                F.expr("format_number(headline_value, '0.##')"),
            ).alias("sentence"),
        )
    )
