"""Parquet tables written in numbered batches, safe to restart at any point.

Each batch has its own directory and becomes visible only once Spark marks it complete. Rewriting a batch
overwrites it, so rerunning an interrupted job neither loses nor duplicates rows.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulsight.functions.logic import all_of, any_of, null_as_false
from haulsight.operators.joins import Lookup, join_on
from haulsight.operators.selection import (
    deduplicate_and_range_partition,
    latest_per_key,
)
from haulsight.sources.folders import list_complete_folders, is_complete, write_complete

MAX_KEY_RANGES = 100
# Parquet stores min/max statistics per page, so a page is the smallest unit that a lookup can read.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2_000}


class BatchTable:
    """An append-only table made up of all its completed batches."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def has(self, batch_id: int) -> bool:
        return is_complete(self.spark, self.folder(batch_id))

    def batches(self, before: int | None = None) -> list[int]:
        """Return the IDs of completed batches in ascending order."""
        batch_ids = (
            int(name.partition("=")[2])
            for name in list_complete_folders(self.spark, f"{self.path}/batch=*")
        )
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )

    def last_batch(self, before: int | None = None) -> int:
        """Return the latest completed batch ID, or -1. Streams pass their batch ID as `before` to avoid a listing."""
        return (
            before - 1
            if before and self.has(before - 1)
            else max(self.batches(before), default=-1)
        )

    def next_batch(self) -> int:
        return self.last_batch() + 1

    def write(self, batch_id: int, rows: DataFrame, **options: object) -> None:
        write_complete(
            rows.select(*self.schema.names), self.folder(batch_id), **options
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all completed batches by default."""
        paths = [
            self.folder(batch_id)
            for batch_id in (self.batches() if batch_ids is None else batch_ids)
        ]
        if not paths:
            null_cols = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(0).select(*null_cols).limit(0)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read the latest batch, for tables in which each batch is a full snapshot."""
        last_batch_id = self.last_batch(before)
        return self.read([last_batch_id] if last_batch_id >= 0 else [])


def _key_range_filter(lookup_df: DataFrame, key: str) -> Column:
    """Build a predicate for Parquet data skipping from a few narrow ranges that cover every `key` in `lookup_df`.

    Keys are grouped into ranges by prefix, so an isolated old key does not widen a range of recent keys.
    """
    key_str = F.col(key).cast("string")
    for suffix_length in (int(2 * 1.5**attempt) for attempt in count()):
        prefix_groups = lookup_df.groupBy(
            F.left(key_str, F.length(key_str) - suffix_length)
        )
        ranges = prefix_groups.agg(F.min(key), F.max(key)).take(MAX_KEY_RANGES + 1)
        if len(ranges) <= MAX_KEY_RANGES:
            return any_of(
                [
                    F.isnull(key),
                    *(F.col(key).between(low, high) for _, low, high in ranges),
                ]
            )


class KeyedTable:
    """A merge-on-read table with one current row per key, updated by consecutive batches of upserts and deletes.

    Each batch writes only its changed rows, sorted by key, and newer batches override older ones on read.
    Compaction is tiered: every `merge_every`-th batch compacts the batches since the previous compaction, every
    `merge_every`-th compaction merges those in turn, and so on. Read and write amplification therefore grow
    logarithmically with the batch count, and batch 0 is never rewritten. Files are never deleted, so concurrent
    readers are safe; `superseded_folders` lists the directories that a retention policy may remove.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        merge_every: int = 8,
    ):
        if merge_every < 2:
            raise ValueError("merge_every must be at least 2")
        self.keys = list(keys)
        self.merge_every = merge_every
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        storage_schema = (
            StructType(list(self.schema))
            .add("_batch", "long")
            .add("_deleted", "boolean")
        )
        self.folders = BatchTable(spark, path, storage_schema)

    def next_batch(self) -> int:
        return self.folders.next_batch()

    def create(self, rows: DataFrame, drop_copies: bool = False) -> None:
        """Write the initial rows as batch 0 unless the table already exists. `drop_copies` deduplicates them first."""
        if self.next_batch() == 0:
            self.upsert(
                0,
                (
                    deduplicate_and_range_partition(rows, self.keys)
                    if drop_copies
                    else rows.repartitionByRange(*self.keys)
                ),
            )

    def _span(self, batch_id: int) -> int:
        """Return the number of batches, up to and including this one, whose changes its directory contains."""
        return (
            self.merge_every * self._span(batch_id // self.merge_every)
            if batch_id and not batch_id % self.merge_every
            else 1
        )

    def _layers(self, before: int | None) -> list[int]:
        """Return the IDs of the batches needed to reconstruct the table, oldest first. Batch 0 may not exist."""
        batch_id = self.folders.last_batch(before)
        layers = []
        while batch_id > 0 or (batch_id == 0 and self.folders.has(0)):
            layers.insert(0, batch_id)
            batch_id -= self._span(batch_id)
        return layers

    def read(self, before: int | None = None, only: Lookup | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch `before`.

        `only` must be keyed by a prefix or all of the table's keys. It limits the result to matching rows and
        the scan to their key ranges.
        """
        layers = self._layers(before)
        range_filter = (
            _key_range_filter(only.table, self.keys[0])
            if only and layers
            else F.lit(True)
        )

        def read_batches(batch_ids: list[int]) -> DataFrame:
            rows = self.folders.read(batch_ids).filter(range_filter)
            return (
                only.join(rows, "left_semi", skewed=only.keys != self.keys)
                if only and batch_ids
                else rows
            )

        rows = read_batches(layers[:1])
        if delta_layers := layers[1:]:
            changes = read_batches(delta_layers)
            unchanged = join_on(
                rows, changes.select(*self.keys), self.keys, "left_anti"
            )
            rows = unchanged.union(
                latest_per_key(changes, self.keys, ["_batch"])
                if len(delta_layers) > 1
                else changes
            )
        return rows.filter(~F.col("_deleted")).select(*self.schema.names)

    def read_with_previous(self, before: int) -> DataFrame:
        """Read the current rows with their values prior to batch `before` in `previous_` columns (null for new keys).

        A single join both applies the changes and pairs old and new values, so the old snapshot is shuffled only once.
        """
        layers = [layer for layer in self._layers(None) if layer >= before]
        changes = self.folders.read(layers)
        latest_changes = (
            latest_per_key(changes, self.keys, ["_batch"])
            if len(layers) > 1
            else changes
        )
        old, new = (
            {name: F.col(f"{side}.{name}") for name in self.schema.names}
            for side in ("old", "new")
        )
        join_condition = all_of(old[key].eqNullSafe(new[key]) for key in self.keys)
        joined_df = (
            self.read(before)
            .alias("old")
            .join(latest_changes.alias("new"), join_condition, "full")
        )
        return joined_df.filter(~null_as_false(F.col("_deleted"))).select(
            *(
                F.when(F.isnull("_batch"), old[name]).otherwise(new[name]).alias(name)
                for name in self.schema.names
            ),
            *(
                old[name].alias(f"previous_{name}")
                for name in self.schema.names
                if name not in self.keys
            ),
        )

    def totals_with(self, batch_id: int, increments: Lookup) -> DataFrame:
        """Return the sum of `increments` and the totals stored for the same keys before `batch_id`."""
        metrics = [name for name in increments.table.columns if name not in self.keys]
        stored_df = self.read(before=batch_id, only=increments).select(
            *increments.table.columns
        )
        return (
            stored_df.union(increments.table)
            .groupBy(*self.keys)
            .agg(*(F.sum(name).alias(name) for name in metrics))
        )

    def upsert(
        self, batch_id: int, rows: DataFrame, delete_where: Column | None = None
    ) -> None:
        """Upsert `rows`, which must be unique by key. Rows matching `delete_where` are written as tombstones."""
        is_deleted = F.lit(False) if delete_where is None else delete_where
        rows = rows.select(
            *self.schema.names,
            F.lit(batch_id).cast("long").alias("_batch"),
            is_deleted.alias("_deleted"),
        )
        if (span := self._span(batch_id)) > 1:
            rows_to_compact = self.folders.read(
                [layer for layer in self._layers(batch_id) if layer > batch_id - span]
            )
            rows = latest_per_key(
                rows.union(rows_to_compact), self.keys, ["_batch"]
            ).repartitionByRange(*self.keys)
        self.folders.write(
            batch_id, rows.sortWithinPartitions(*self.keys), **_SMALL_PAGE_OPTIONS
        )

    def superseded_folders(self) -> list[str]:
        """List the directories that are not needed to read the current snapshot or rerun the last batch."""
        active_ids = {*self._layers(None), *self._layers(self.folders.last_batch())}
        return [
            self.folders.folder(batch_id)
            for batch_id in self.folders.batches()
            if batch_id not in active_ids
        ]
