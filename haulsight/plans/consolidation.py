"""Consolidate orders from the change feed, the head office table and depot exports, then republish them.

Overwrites `depot_lines`, the `freight_orders` table, the eight `reports`, their `headlines` and `order_accounts`
in the output directory. `order_accounts` is truncated first and written last, so it has rows only when all outputs
are complete and come from the same run. Rerun the job to recover from an interruption.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.changes.orders import VERSION_COLUMNS, is_cancellation
from haulsight.functions.dates import month_label, month_start
from haulsight.functions.delivery import has_valid_dates, is_on_time
from haulsight.functions.logic import null_as_false
from haulsight.operators.joins import Lookup
from haulsight.operators.selection import latest_per_key
from haulsight.plans.refresh import load_orders_table, publish_headlines
from haulsight.quality import depot_lines
from haulsight.reports.standing import publish_reports
from haulsight.schemas import DATE_COLUMNS, SHIPMENT_COLUMNS
from haulsight.sources.folders import scratch_folder
from haulsight.sources.tables import write_parquet

FEED, STORED, DEPOT = "feed", "stored", "depot"
CANCELLED = "cancelled"
DROPPED = "dropped"
PUBLISHED = "published"


def consolidate_orders(
    messages: DataFrame, stored_orders: DataFrame, depot_orders: DataFrame
) -> DataFrame:
    """Deduplicate orders across sources, adding the `source` and a `cancelled` flag.

    Each order takes all its values from one record. In order of precedence, that is its latest feed message, its
    stored row or its last depot line. This needs a single aggregation, with partial aggregation on the map side.
    """
    sources = {
        DEPOT: depot_orders.select(*SHIPMENT_COLUMNS, "file_name", "line_no"),
        STORED: stored_orders.select(*SHIPMENT_COLUMNS),
        FEED: messages.select(
            *SHIPMENT_COLUMNS, *VERSION_COLUMNS, is_cancellation().alias("cancelled")
        ),
    }
    ranked_sources = (
        df.withColumns({"source": F.lit(source), "authority": F.lit(priority)})
        for priority, (source, df) in enumerate(sources.items())
    )
    candidates = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        ranked_sources,
    )
    deduplicated = latest_per_key(
        candidates,
        ["order_id"],
        ["authority", *VERSION_COLUMNS, "file_name", "line_no"],
    )
    return deduplicated.select(
        *SHIPMENT_COLUMNS,
        "source",
        null_as_false(F.col("cancelled")).alias("cancelled"),
    )


def _classify_order_outcomes(
    consolidated: DataFrame, published: DataFrame
) -> DataFrame:
    """Label each order with its `source` and outcome (`fate`). Published orders are read from the published table."""
    outcome = (
        F.when(F.col("cancelled"), CANCELLED)
        .when(~has_valid_dates(), DROPPED)
        .alias("fate")
    )
    excluded = consolidated.select("source", *DATE_COLUMNS, outcome).filter(
        F.isnotnull("fate")
    )
    # Most orders come from the stored table, so the lookup only needs to cover the other sources.
    sources = Lookup(
        consolidated.filter(F.col("source") != STORED).select("order_id", "source"),
        ["order_id"],
    )
    included = (
        sources.join(published, skewed=False)
        .fillna({"source": STORED})
        .withColumn("fate", F.lit(PUBLISHED))
    )
    return included.unionByName(excluded, allowMissingColumns=True)


def _summarize_order_outcomes(orders: DataFrame) -> DataFrame:
    """Aggregate outcome counts and published order totals by source and order month."""
    outcome = F.col("fate")
    summary = orders.groupBy("source", month_start().alias("order_month")).agg(
        F.count("*").alias("total_orders"),
        *(
            F.count_if(outcome == name).alias(f"{name}_orders")
            for name in (CANCELLED, DROPPED, PUBLISHED)
        ),
        F.count_if((outcome == PUBLISHED) & is_on_time()).alias("on_time_orders"),
        F.sum("weight_kg").alias("total_weight_kg"),
        F.sum("freight_cost").alias("total_freight_cost"),
    )
    return summary.withColumn("order_month", month_label("order_month"))


def republish(
    messages: DataFrame, stored_orders: DataFrame, export_lines: DataFrame, output: str
) -> DataFrame:
    """Clean the consolidated orders using statistics fitted on them, publish them and return `order_accounts`."""
    summary_path = f"{output}/order_accounts"
    write_parquet(
        _summarize_order_outcomes(
            stored_orders.withColumns({"source": F.lit(STORED), "fate": F.lit(DROPPED)})
        ).limit(0),
        summary_path,
    )
    lines = depot_lines.store_by_outcome(
        depot_lines.validate_lines(export_lines), f"{output}/depot_lines"
    )
    with scratch_folder(stored_orders.sparkSession, "consolidated_orders") as temp_dir:
        consolidated = write_parquet(
            consolidate_orders(
                messages, stored_orders, depot_lines.loaded_orders(lines)
            ),
            temp_dir,
        )
        published = load_orders_table(
            consolidated.filter(~F.col("cancelled")).select(*SHIPMENT_COLUMNS), output
        )
        publish_headlines(publish_reports(published, f"{output}/reports"), output)
        return write_parquet(
            _summarize_order_outcomes(
                _classify_order_outcomes(consolidated, published)
            ),
            summary_path,
        )
