"""Name variant detection and standardization. Reports match names exactly, so each variant forms a separate group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.functions.names import plain_name
from haulsight.operators.joins import Lookup
from haulsight.runtime import checkpoint
from haulsight.schemas import NAME_COLUMNS


def distinct_values(
    orders: DataFrame, columns: Sequence[str] = NAME_COLUMNS
) -> DataFrame:
    """Count rows for each distinct value in the string `columns`, including null."""
    unpivoted = orders.unpivot([], list(columns), "column_name", "value")
    return unpivoted.groupBy("column_name", "value").agg(
        F.count("*").alias("row_count")
    )


def name_variants(
    orders: DataFrame, columns: Sequence[str] = NAME_COLUMNS
) -> DataFrame:
    """Find values that differ from their most frequent spelling (`usual_value`) only in case or surrounding spaces."""
    value_counts = checkpoint(
        distinct_values(orders, columns).withColumn("name", plain_name("value"))
    )
    canonical = value_counts.groupBy("column_name", "name").agg(
        F.min_by("value", F.struct(-F.col("row_count"), "value")).alias("usual_value")
    )
    return (
        value_counts.join(canonical, ["column_name", "name"])
        .filter(F.col("value") != F.col("usual_value"))
        .drop("name")
    )


def standardize_names(
    orders: DataFrame, variants: DataFrame, columns: Sequence[str] = NAME_COLUMNS
) -> DataFrame:
    """Replace the values listed in `variants` (see `name_variants`) with their canonical spelling."""
    variant_lookup = Lookup(
        variants.select("column_name", "value", "usual_value"), ["column_name", "value"]
    )
    for column in columns:
        joined = variant_lookup.join(
            orders.withColumns({"column_name": F.lit(column), "value": F.col(column)})
        )
        orders = joined.withColumn(column, F.coalesce("usual_value", column)).select(
            *orders.columns
        )
    return orders
