"""Joins that broadcast tables known to be small and mitigate key skew otherwise."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from haulsight.functions.logic import all_not_null, all_of
from haulsight.runtime import checkpoint_and_measure

BROADCAST_LIMIT_SETTING = "spark.haulsight.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
# Conservative upper bound on the ratio of in-memory to on-disk size for rows with distinct keys.
MAX_EXPANSION = 1_000
# Hot keys are the most frequent keys with at least `HOT_KEY_ROWS` rows, estimated by sampling this fraction.
HOT_KEY_SAMPLE = 0.01
HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 10_000
STREAM_SALTS = 16


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = True,
) -> DataFrame:
    """Equi-join on `keys`, preserving column order. Supports inner, left, semi and anti joins."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    key_pairs = [(F.col(key), F.col(alias)) for key, alias in right_aliases.items()]
    join_condition = all_of(
        lhs.eqNullSafe(rhs) if match_nulls else lhs == rhs for lhs, rhs in key_pairs
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Sample `rows` and return a checkpointed table of up to `MAX_HOT_KEYS` hot keys, or None if none are found."""
    key_counts = (
        rows.select(*keys)
        .sample(HOT_KEY_SAMPLE, seed=0)
        .groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
    )
    frequent_keys = key_counts.filter(
        F.col("_rows") >= HOT_KEY_ROWS * HOT_KEY_SAMPLE
    ).orderBy(F.desc("_rows"))
    hot_keys, metrics = checkpoint_and_measure(
        frequent_keys.limit(MAX_HOT_KEYS).drop("_rows"), keys=F.count("*")
    )
    return hot_keys if metrics["keys"] else None


def skew_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join `facts` to a `table` of any size with one row per key, without shuffling fact rows that have hot keys.

    Only the table's hot-key rows are broadcast, so at most `MAX_HOT_KEYS` rows. The remaining keys use a
    shuffle join; each has either few rows or less than 1/`MAX_HOT_KEYS` of all rows.
    """
    join = partial(join_on, keys=keys, match_nulls=match_nulls)
    if (hot_keys := find_hot_keys(facts, keys)) is None:
        return join(facts, table, how=how)

    def filter_hot_keys(rows: DataFrame, include: bool = True) -> DataFrame:
        return join_on(
            rows, F.broadcast(hot_keys), keys, "left_semi" if include else "left_anti"
        )

    hot_joined = join(
        filter_hot_keys(facts), F.broadcast(filter_hot_keys(table)), how=how
    )
    return hot_joined.unionByName(
        join(filter_hot_keys(facts, include=False), table, how=how)
    )


def _stream_join(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str, match_nulls: bool
) -> DataFrame:
    """Join with every key salted into `STREAM_SALTS` buckets, since a stream's hot keys are not known in advance."""
    salted_facts = facts.withColumn(
        "_salt", F.pmod(F.hash(*facts.columns), STREAM_SALTS)
    )
    replicated_table = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(STREAM_SALTS - 1)))
    )
    return join_on(
        salted_facts, replicated_table, [*keys, "_salt"], how, match_nulls
    ).drop("_salt")


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate each row's size in a broadcast hash table, in bytes."""
    size = F.lit(32 + 16 * len(rows.columns))
    for field in rows.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif not isinstance(field.dataType, AtomicType):
            size += F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0))
    return size


def _broadcast_limit(table: DataFrame) -> int:
    return int(
        table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )


class Lookup:
    """A lookup table with one row per key, checkpointed and sized once for joining to large tables.

    It is broadcast if it fits within `spark.haulsight.broadcastLimitBytes` and uses `skew_join` otherwise. Extra
    global aggregates passed as keyword arguments are computed in the same pass and exposed in `measures`.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], **measures: Column):
        self.keys = list(keys)
        self.table, self.measures = checkpoint_and_measure(
            table,
            bytes=F.sum(_estimate_row_bytes(table)),
            null_keys=F.count_if(~all_not_null(*keys)),
            **measures,
        )
        self.fits_broadcast = (self.measures["bytes"] or 0) <= _broadcast_limit(table)

    def join(
        self, facts: DataFrame, how: str = "left", skewed: bool = True
    ) -> DataFrame:
        """Join `facts` to the lookup table with null-safe key equality. Defaults to a left join.

        Pass `skewed=False` to skip skew handling when `facts` is known to have no hot keys.
        """
        match_nulls = self.measures["null_keys"] > 0
        if self.fits_broadcast:
            return join_on(facts, F.broadcast(self.table), self.keys, how, match_nulls)
        join = (_stream_join if facts.isStreaming else skew_join) if skewed else join_on
        return join(facts, self.table, self.keys, how, match_nulls)

    def prune(self, facts: DataFrame) -> DataFrame:
        """Drop unmatched `facts` if the table can be broadcast; otherwise return them all to avoid a shuffle."""
        return self.join(facts, "left_semi") if self.fits_broadcast else facts


def _is_small_file(table: DataFrame) -> bool:
    """Return whether `table` only projects or filters files small enough to broadcast, even if highly compressed."""
    plan = table._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    max_bytes = _broadcast_limit(table) / MAX_EXPANSION
    return (
        plan.nodeName() == "LogicalRelation" and plan.stats().sizeInBytes() <= max_bytes
    )


def lookup(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `facts` to a single-use lookup table with one row per key. See `Lookup` for repeated joins."""
    if _is_small_file(table):
        return join_on(facts, F.broadcast(table), keys, how)
    return Lookup(table, keys).join(facts, how)


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_salt: int = 5_000
) -> DataFrame:
    """Inner join two deduplicated DataFrames, salting keys that are skewed on either side.

    On each side, a key's rows are hashed into salt buckets of about `rows_per_salt` rows and replicated so that
    every pair of left and right buckets has its own join key. Unskewed keys use one bucket and are not replicated.
    """
    tagged_keys = left.select(*keys, F.lit(True).alias("_is_left")).union(
        right.select(*keys, F.lit(False))
    )
    bucket_counts = tagged_keys.groupBy(*keys).agg(
        F.ceil(F.count_if("_is_left") / rows_per_salt).alias("_left_pieces"),
        F.ceil(F.count_if(~F.col("_is_left")) / rows_per_salt).alias("_right_pieces"),
    )
    skewed_keys = Lookup(
        bucket_counts.filter(F.greatest("_left_pieces", "_right_pieces") > 1), keys
    )

    def add_salts(rows: DataFrame, this_side: str, other_side: str) -> DataFrame:
        num_buckets, other_num_buckets = (
            F.greatest(f"_{side}_pieces", F.lit(1)) for side in (this_side, other_side)
        )
        return skewed_keys.join(rows).select(
            *rows.columns,
            F.pmod(F.xxhash64(*rows.columns), num_buckets).alias(f"_{this_side}_salt"),
            F.explode(F.sequence(F.lit(0), other_num_buckets - 1)).alias(
                f"_{other_side}_salt"
            ),
        )

    salts = ["_left_salt", "_right_salt"]
    return join_on(
        add_salts(left, "left", "right"),
        add_salts(right, "right", "left"),
        [*keys, *salts],
    ).drop(*salts)
