"""Dataset publishing for the six dashboard panels. Rendering is handled by an external charting tool."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from haulsight.reports import panels
from haulsight.reports.standing import LANE_DELAY, MONTHLY_TREND, OTD_BY_CARRIER, Report
from haulsight.runtime import checkpoint, run_concurrently
from haulsight.sources.tables import write_parquet


@dataclass(frozen=True)
class Panel:
    """A dashboard panel, with SQL expressions for the lower and upper bounds of its plotted values."""

    number: int
    name: str
    low: str = "NULL"
    high: str | None = None

    def publish(self, df: DataFrame, path: str) -> dict["Panel", DataFrame]:
        """Overwrite the panel's directory under `path` and return a mapping from the panel to its written dataset."""
        return {self: write_parquet(df, f"{path}/{self.name}")}


CARRIER_BARS = Panel(1, "otd_by_carrier", "on_time_percentage")
BOX_PLOT = Panel(2, "delay_box_stats", "whisker_low", "whisker_high")
SCATTER_PLOT = Panel(3, "cost_value_sample")
TREND_LINES = Panel(4, "monthly_trend", "total_orders")
HEAT_MAP = Panel(5, "lane_delay_matrix", "avg_delay_days")
SEGMENT_BARS = Panel(6, "segment_status_counts", "late_orders + on_time_orders")


def publish_heat_map(lane_delays: DataFrame, path: str) -> dict[Panel, DataFrame]:
    """Publish the `lane_delay` report as an origin-destination matrix in both long and wide format."""
    datasets = HEAT_MAP.publish(panels.lane_delay_matrix(checkpoint(lane_delays)), path)
    write_parquet(
        panels.pivot_delay_matrix(datasets[HEAT_MAP]), f"{path}/{HEAT_MAP.name}_wide"
    )
    return datasets


def _publish_delay_panels(orders: DataFrame, path: str) -> dict[Panel, DataFrame]:
    counts = checkpoint(
        panels.delay_counts(orders, "shipping_mode", "customer_segment")
    )
    box_plot_result = BOX_PLOT.publish(panels.delay_box_stats(counts), path)
    return box_plot_result | SEGMENT_BARS.publish(
        panels.segment_status_counts(counts), path
    )


def publish_dashboard(
    orders: DataFrame,
    get_report_df: Callable[[Report], DataFrame],
    path: str,
    expected_orders: int | None = None,
) -> dict[Panel, DataFrame]:
    """Publish all panels concurrently: three from reports supplied by `get_report_df`, the rest in two order scans."""
    results = run_concurrently(
        orders.sparkSession,
        [
            lambda: publish_heat_map(get_report_df(LANE_DELAY), path),
            lambda: _publish_delay_panels(orders, path),
            lambda: SCATTER_PLOT.publish(
                panels.cost_value_sample(orders, expected_orders=expected_orders), path
            ),
            lambda: CARRIER_BARS.publish(
                OTD_BY_CARRIER.in_order(get_report_df(OTD_BY_CARRIER)), path
            ),
            lambda: TREND_LINES.publish(
                MONTHLY_TREND.in_order(get_report_df(MONTHLY_TREND)), path
            ),
        ],
    )
    return dict(
        sorted(
            (item for result in results for item in result.items()),
            key=lambda item: item[0].number,
        )
    )


def compute_axis_ranges(datasets: Mapping[Panel, DataFrame]) -> DataFrame:
    """Return the row count and the minimum and maximum plotted values for each panel."""
    axis_ranges = (
        df.selectExpr(
            f"{panel.number} AS panel_no",
            f"'{panel.name}' AS panel",
            "count(*) AS row_count",
            f"min(double({panel.low})) AS min_value",
            f"max(double({panel.high or panel.low})) AS max_value",
        )
        for panel, df in datasets.items()
    )
    return reduce(DataFrame.union, axis_ranges)
