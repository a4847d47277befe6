"""Helpers for keying documents, materializing intermediate results and joining them back to the corpus."""

import string
import uuid
from collections.abc import Sequence
from contextlib import AbstractContextManager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.operators import joins
from haulsight.operators.joins import BROADCAST_LIMIT_SETTING, Lookup
from haulsight.runtime import checkpoint, default_settings

DOC_KEY_SCHEMA = "doc struct<id: bigint, digest: bigint>"


def doc_id() -> Column:
    """Cast the document id to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def doc_key() -> Column:
    """Build the `doc` key, which distinguishes documents even if their ids are null or duplicated.

    It depends only on the row, so a retried task produces the same keys. Duplicate rows share a key.
    """
    return F.struct(
        doc_id().alias("id"), F.xxhash64(text_or_empty()).alias("digest")
    ).alias("doc")


def text_or_empty(column: str = "text") -> Column:
    """Return the text, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def text_bytes(column: str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary").alias(column)


def valid_text() -> Column:
    """Return the text with invalid UTF-8 replaced by U+FFFD, treating null as empty."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def lower_ascii(text: Column) -> Column:
    """Lowercase only the ASCII letters in `text`."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _materialization_context(spark: SparkSession) -> AbstractContextManager:
    """Clean up shuffle files as soon as a result is materialized, and use Spark's own broadcast threshold."""
    broadcast_threshold = (
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        BROADCAST_LIMIT_SETTING: str(broadcast_threshold),
    }
    return default_settings(spark, settings)


def store(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage, so that it is computed once and survives executor loss."""
    with _materialization_context(df.sparkSession):
        # A DataFrame's shuffle cleanup mode is fixed by the settings in effect when it is created.
        return checkpoint(df.select("*"))


def materialize_lookup(table: DataFrame, *keys: str, **measures: Column) -> Lookup:
    """Materialize a table with one row per key and compute its `measures`, for use in skew-resistant joins."""
    with _materialization_context(table.sparkSession):
        return Lookup(table, keys, **measures)


class GroupStats:
    """Materialized aggregates with one row per key, where `members` counts the rows they will be joined back to.

    The counts reveal hot keys that must bypass the shuffle, without another scan of those rows.
    """

    def __init__(self, totals: DataFrame, *keys: str, **measures: Column):
        self._lookup = materialize_lookup(
            totals, *keys, largest=F.coalesce(F.max("members"), F.lit(0)), **measures
        )
        self.table, self.measures = self._lookup.table, self._lookup.measures

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        return self._lookup.join(
            df, how, skewed=self.measures["largest"] >= joins.HOT_KEY_ROWS
        )


def with_group_stats(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    min_members: int = 1,
    how: str = "inner",
) -> DataFrame:
    """Add each group's size (`members`) and `aggregates` to its rows: a skew-resistant alternative to a window."""
    totals = df.groupBy(*keys).agg(F.count("*").alias("members"), *aggregates)
    return GroupStats(totals.filter(F.col("members") >= min_members), *keys).join(
        df, how
    )


def top_rows_by_weight(df: DataFrame, weight: Column, max_rows: int) -> DataFrame:
    """Return at most `max_rows` rows with the highest positive `weight`.

    A sort and limit would send `max_rows` rows from every partition to one task, so a histogram finds the
    cutoff instead. Rows of nearly equal weight share a bin and are kept or dropped together.
    """
    weight_bin = F.floor(8 * F.log2(weight))
    histogram = dict(sorted(df.groupBy(weight_bin).count().collect(), reverse=True))
    top_bins = [
        bin_id
        for bin_id, cumulative_rows in zip(histogram, accumulate(histogram.values()))
        if cumulative_rows <= max_rows
    ]
    return df.filter(weight_bin >= top_bins[-1] if top_bins else F.lit(False))


def annotate(docs: DataFrame, annotations: Lookup, how: str = "left") -> DataFrame:
    """Join `docs` to `annotations` on the `doc` key, adding the non-key annotation columns."""
    lookup_df = (
        F.broadcast(annotations.table)
        if annotations.fits_broadcast
        else annotations.table
    )
    base_df = docs.drop(*(name for name in lookup_df.columns if name != "doc"))
    # Compute the join key once as a column. Computing it in the join condition would shuffle every text.
    join_key = f"doc_{uuid.uuid4().hex}"
    return (
        base_df.withColumn(join_key, doc_key())
        .join(lookup_df.withColumnRenamed("doc", join_key), join_key, how)
        .drop(join_key)
    )


def select_distinct_docs(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return one row of `docs` for each distinct `doc` in `doc_keys`. Each task deduplicates before the shuffle."""
    distinct_docs = docs.select(doc_key(), F.struct("*").alias("row")).dropDuplicates(
        ["doc"]
    )
    return (
        materialize_lookup(doc_keys, "doc")
        .join(distinct_docs, "left_semi", skewed=False)
        .select("row.*")
    )
