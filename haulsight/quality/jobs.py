"""Data quality jobs. Each job reads its input tables from `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.operators.sampling import sample_fraction
from haulsight.quality import audits, depot_lines, spellings
from haulsight.quality.cleaning import OrderCleaner, clean_orders
from haulsight.runtime import resolve_output_dir
from haulsight.sources import depot_files, tables
from haulsight.sources.csv_files import write_csv

AUDIT_FRACTION = 0.015
AUDIT_SEED = 101


def clean_shipments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the six cleaning rules to raw orders, log the violations and write the result as CSV."""
    raw_orders = tables.raw_shipments(spark, data_dir)
    cleaner = OrderCleaner.fit(raw_orders)
    path = f"{resolve_output_dir(spark, output, 'clean_shipments')}/cleaned_csv"
    audits.write_cleaned(
        raw_orders, cleaner, lambda cleaned_orders: write_csv(cleaned_orders, path)
    )
    return cleaner.transform(raw_orders)


def coerce_dates_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce string or timestamp date columns to dates, then clean the raw orders."""
    return clean_orders(
        tables.load_shipments(
            spark, tables.input_table_path(data_dir, "raw_shipments"), coerce_dates=True
        )
    )


def clean_shipments_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw orders using single-scan approximate medians with a rank error of at most 0.1%."""
    return clean_orders(tables.raw_shipments(spark, data_dir), approximate=True)


def fit_cost_medians(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the median cost per mode and carrier, so later batches are imputed with the same values."""
    path = f"{resolve_output_dir(spark, output, 'fit_cost_medians')}/cost_statistics"
    cleaner = OrderCleaner.fit(tables.raw_shipments(spark, data_dir), ["freight_cost"])
    cleaner.save(spark, path)
    return cleaner.cost_table()


def replace_weight_outliers_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace weight outliers with the median for the order's customer segment."""
    return audits.impute_weights_by_segment(tables.raw_shipments(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column before and after cleaning."""
    raw_orders = tables.raw_shipments(spark, data_dir)
    return audits.null_profile(raw_orders, OrderCleaner.fit(raw_orders))


def violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each cleaning rule."""
    return audits.violation_counts(tables.raw_shipments(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a cleaning run in one row: input, dropped and output row counts, and the imputed values."""
    raw_orders = tables.raw_shipments(spark, data_dir)
    return audits.cleaning_summary(
        raw_orders, OrderCleaner.fit(raw_orders, ["customer_segment", "weight_kg"])
    )


def repair_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each repair with its order and its old and new values, to distinguish billed from imputed amounts."""
    raw_orders = tables.raw_shipments(spark, data_dir)
    return audits.repair_log(raw_orders, OrderCleaner.fit(raw_orders))


def defects_by_carrier_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid records and the effect of cleaning on spend per carrier and month."""
    raw_orders = tables.raw_shipments(spark, data_dir)
    return audits.defects_by_carrier_month(
        raw_orders, OrderCleaner.fit(raw_orders, ["freight_cost"])
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw orders for each distinct mode, carrier, region and segment value."""
    return spellings.distinct_values(tables.raw_shipments(spark, data_dir))


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spelling variants of more frequent names, with their row counts."""
    return spellings.name_variants(tables.raw_shipments(spark, data_dir))


def standardize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map names in raw orders to their canonical spelling, so reports group variants together."""
    raw_orders = tables.raw_shipments(spark, data_dir)
    return spellings.standardize_names(raw_orders, spellings.name_variants(raw_orders))


def repeated_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order IDs and the amount by which they inflate reported spend."""
    return audits.find_duplicate_order_ids(
        clean_orders(tables.raw_shipments(spark, data_dir), ["freight_cost"])
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample exactly 1.5% of the orders with a delivery date for manual review."""
    delivered_orders = tables.raw_shipments(spark, data_dir).filter(
        F.isnotnull("actual_delivery_date")
    )
    candidates = delivered_orders.select(
        "order_id", "order_date", "carrier", "actual_delivery_date", "freight_cost"
    )
    return sample_fraction(candidates, AUDIT_FRACTION, AUDIT_SEED, exact=True)


def export_raw_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export raw orders as CSV and return the data read back from the export."""
    path = f"{resolve_output_dir(spark, output, 'export_raw_csv')}/raw_csv"
    write_csv(tables.raw_shipments(spark, data_dir), path)
    return tables.load_shipments(spark, path, "csv")


def ingest_export_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Ingest a directory of depot CSV files as typed orders and quarantine malformed lines.

    If no `landing` directory is given, the files are first reconstructed from the `export_lines` table.
    """
    output = resolve_output_dir(spark, output, "ingest_export_files")
    line_sep = None
    if landing is None:
        landing = f"{output}/depot_files"
        line_sep = depot_files.CSV_LINE_END
        depot_files.lay_out_files(tables.export_lines(spark, data_dir), landing)
    validated_lines = depot_lines.validate_lines(
        depot_files.read_lines(spark.read, landing, line_sep)
    )
    return depot_lines.loaded_orders(
        depot_lines.store_by_outcome(validated_lines, f"{output}/depot_lines")
    )


def quarantine_export_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write rejected depot lines with their source location and rejection reason, for correction and resubmission."""
    rejected_lines = depot_lines.quarantined_lines(
        depot_lines.validate_lines(tables.export_lines(spark, data_dir))
    )
    return tables.write_parquet(
        rejected_lines,
        f"{resolve_output_dir(spark, output, 'quarantine_export_lines')}/quarantine",
    )


def reconcile_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each depot line against the head office order and report any mismatched fields."""
    depot_orders = depot_lines.loaded_orders(
        depot_lines.validate_lines(tables.export_lines(spark, data_dir))
    )
    return depot_lines.reconcile(depot_orders, tables.raw_shipments(spark, data_dir))
