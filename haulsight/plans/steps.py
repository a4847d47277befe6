"""Individual pipeline steps exposed as standalone jobs, for inspecting the effect of each step."""

from pyspark.sql import Column, DataFrame, SparkSession

from haulsight.functions import costs, dates, delivery, sqlite_dates
from haulsight.operators import columns, imputation, sampling, selection
from haulsight.plans.published import query_published
from haulsight.pricing import bookings, tariff
from haulsight.quality import rules
from haulsight.quality.cleaning import clean_orders
from haulsight.quality.rules import DEFAULT_RULES
from haulsight.reports import standing
from haulsight.runtime import resolve_output_dir
from haulsight.schemas import LANE, MODE_CARRIER
from haulsight.sources import csv_files, tables

# The four main shipping modes, from fastest to slowest.
MODES_BY_SPEED = ("Same Day", "Express", "Standard", "Freight/LTL")

MODE_MIX_SQL = """
WITH volumes AS (SELECT customer_segment, shipping_mode, count(*) AS total_orders FROM freight_orders GROUP BY ALL)
SELECT *, 100 * total_orders / sum(total_orders) OVER (PARTITION BY customer_segment) AS segment_share_pct
FROM volumes
"""


def _select_order_measures(orders: DataFrame, **measures: Column) -> DataFrame:
    return orders.withColumns(measures).select("order_id", *measures)


def _load_priced_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    distances = tables.lane_distances(spark, data_dir)
    rate_cards = tables.rate_cards(spark, data_dir)
    return tariff.with_price(tables.bookings(spark, data_dir), distances, rate_cards)


def load_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw orders as all jobs do, validating the schema and converting NaN to null."""
    return tables.raw_shipments(spark, data_dir)


def write_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned orders as CSV and return the rows read back from it."""
    path = f"{resolve_output_dir(spark, output, 'write_csv')}/cleaned_csv"
    csv_files.write_csv(clean_orders(load_shipments(spark, data_dir)), path)
    return tables.load_shipments(spark, path, "csv")


def replace_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the `raw_freight_orders` SQL table with the raw orders and return it."""
    path = f"{resolve_output_dir(spark, output, 'replace_table')}/raw_freight_orders"
    return tables.replace_table(
        load_shipments(spark, data_dir), path, "raw_freight_orders"
    )


def run_sql(
    spark: SparkSession, data_dir: str, statement: str = MODE_MIX_SQL
) -> DataFrame:
    """Query the cleaned orders as `freight_orders`. The default query returns the shipping mode mix per segment.

    Reads the published table if `data_dir` contains one, such as from a refresh. Otherwise, cleans the raw orders.
    """
    if tables.is_published(spark, f"{data_dir}/{tables.ORDERS_TABLE}"):
        return query_published(spark, data_dir, statement)
    sqlite_dates.register_sqlite_dates(spark)
    return standing.run_sql(clean_orders(load_shipments(spark, data_dir)), statement)


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each feed message's `changed_at` and `received_at` to dates."""
    messages = tables.shipment_updates(spark, data_dir).select(
        "update_id", "order_id", "changed_at", "received_at"
    )
    return columns.normalize_dates(messages, ["changed_at", "received_at"])


def drop_chrono_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply cleaning rule 1 only: drop orders whose delivery date precedes their order date."""
    return rules.drop_chrono_violations(load_shipments(spark, data_dir))


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply cleaning rules 1 and 2, imputing missing segments with the most frequent value."""
    return imputation.impute_mode(
        drop_chrono_violations(spark, data_dir), "customer_segment"
    )


def replace_outliers_global_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply cleaning rules 1 and 3, replacing weight outliers with the global median."""
    orders = drop_chrono_violations(spark, data_dir)
    return imputation.replace_outliers_global_median(
        orders, "weight_kg", DEFAULT_RULES.max_weight_kg
    )


def fix_negative_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply cleaning rules 1 and 4, replacing negative costs with their absolute values."""
    return imputation.fix_negative_values(
        drop_chrono_violations(spark, data_dir), "freight_cost"
    )


def replace_outliers_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply cleaning rules 1, 4 and 5, replacing cost outliers with the median for their mode and carrier."""
    orders = fix_negative_values(spark, data_dir)
    return imputation.replace_outliers_group_median(
        orders, "freight_cost", DEFAULT_RULES.max_cost, MODE_CARRIER
    )


def impute_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply cleaning rules 1 and 4 to 6 in order, imputing missing costs with the median for their mode and carrier."""
    return imputation.impute_group_median(
        replace_outliers_group_median(spark, data_dir), "freight_cost", MODE_CARRIER
    )


def delivered_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed deliveries, which are the basis of all on-time and delay metrics."""
    return rules.delivered_only(load_shipments(spark, data_dir))


def on_time_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each order was delivered by its promised date; null if in transit."""
    return _select_order_measures(
        drop_chrono_violations(spark, data_dir), on_time=delivery.is_on_time()
    )


def delay_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's delay in days from its promised date; negative if early, null if in transit."""
    return _select_order_measures(
        drop_chrono_violations(spark, data_dir), delay_days=delivery.delay_days()
    )


def delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each delivery as `On-Time` or `Late`."""
    return _select_order_measures(
        delivered_only(spark, data_dir), status=delivery.delivery_status()
    )


def cost_ratio_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's freight cost as a percentage of its value, before cleaning."""
    return _select_order_measures(
        load_shipments(spark, data_dir), cost_ratio_pct=costs.cost_ratio_pct()
    )


def order_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's reporting month."""
    return _select_order_measures(
        load_shipments(spark, data_dir), order_month=dates.month_label()
    )


def month_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's month index from the start of the review year, the time axis of the trend reports."""
    return _select_order_measures(
        load_shipments(spark, data_dir), month_index=dates.month_index()
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the two delivery date columns of the raw orders with transit time and delay."""
    durations = {
        "transit_days": delivery.transit_days(),
        "delay_days": delivery.delay_days(),
    }
    columns_to_drop = ["promised_delivery_date", "actual_delivery_date"]
    return columns.project_columns(
        load_shipments(spark, data_dir), add=durations, drop=columns_to_drop
    )


def format_order_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each booking's order ID from its booking number."""
    order_id = bookings.format_order_id("booking_no").alias("order_id")
    return tables.bookings(spark, data_dir).select("booking_no", order_id)


def promise_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each booking's promised delivery date from its service level."""
    bookings_df = tables.bookings(spark, data_dir).select(
        "booking_no", "order_date", "shipping_mode", "shift_days"
    )
    return bookings.with_promise_date(
        bookings_df, tables.service_levels(spark, data_dir)
    )


def shift_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer's requested delivery date for each booking."""
    requested_date = dates.shift_date("promised_delivery_date", "shift_days").alias(
        "requested_date"
    )
    return promise_date(spark, data_dir).select("booking_no", requested_date)


def rate_card_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's distance and unrounded rate card cost, before Same Day limits are applied."""
    return _load_priced_bookings(spark, data_dir).select(
        "booking_no", "shipping_mode", "distance_km", "rated_cost"
    )


def clamp_cost_to_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's unrounded cost before and after clamping Same Day prices to 18-82% of order value."""
    return _load_priced_bookings(spark, data_dir).select(
        "booking_no", "shipping_mode", "order_value", "rated_cost", "price"
    )


def sort_limit(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the top `count` lanes by order volume, with their mean delay."""
    lanes = standing.LANE_DELAY.rows(load_shipments(spark, data_dir))
    return selection.sort_limit(
        lanes, selection.descending_metric_order("total_orders", LANE), count
    )


def best_and_worst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the carriers with the highest and lowest on-time rates."""
    carriers = standing.OTD_BY_CARRIER.rows(load_shipments(spark, data_dir))
    return selection.best_and_worst(carriers, "on_time_percentage", ["carrier"])


def peak_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month with the most orders and its mean delay."""
    months = standing.MONTHLY_TREND.rows(drop_chrono_violations(spark, data_dir))
    return selection.peak_row(months, "total_orders", ["order_month"])


def reorder_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time rates of the four main shipping modes, ordered from fastest to slowest."""
    modes = standing.OTD_BY_MODE.rows(load_shipments(spark, data_dir))
    return selection.reorder_categories(modes, "shipping_mode", MODES_BY_SPEED)


def sample_n(
    spark: SparkSession, data_dir: str, size: int = 2_000, seed: int = 42
) -> DataFrame:
    """Return a deterministic sample of exactly `size` distinct raw orders."""
    return sampling.sample_n(load_shipments(spark, data_dir), size, seed)


def sample_fraction(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Return a deterministic sample of about `fraction` of the distinct raw orders, using a single scan."""
    return sampling.sample_fraction(load_shipments(spark, data_dir), fraction, seed)
