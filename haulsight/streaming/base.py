"""Shared streaming job logic: query startup, checkpoint recovery, deduplication and replay of stored tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from haulsight.runtime import default_settings, is_local
from haulsight.schemas import SHIPMENT_UPDATES, conform_to_schema
from haulsight.sources.batches import KeyedTable
from haulsight.sources.folders import is_complete, write_complete

# Most jobs must detect arbitrarily late duplicates, so keep their state on disk in RocksDB rather than on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the streaming config. State partitions are never coalesced, so the default of 200 is too high locally."""
    local_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return STATE_STORE_SETTINGS | (local_settings if is_local(spark) else {})


class StreamJob(ABC):
    """Base class for jobs that stream from a landing directory and write tables and checkpoints under `output`."""

    schema = SHIPMENT_UPDATES

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def source(self, reader: DataStreamReader, landing: str) -> DataFrame:
        """Return the input stream, by default read from Parquet files with the job's `schema`."""
        return conform_to_schema(
            reader.schema(self.schema).parquet(landing, recursiveFileLookup=True),
            self.schema,
        )

    @abstractmethod
    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last committed batch."""

    def append_to(self, table_name: str, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends to the Parquet table `table_name` under `output`."""
        return df.writeStream.format("parquet").option(
            "path", f"{self.output}/{table_name}"
        )

    def appended(self, table_name: str, schema: StructType | str) -> DataFrame:
        """Read the rows committed by an `append_to` writer."""
        return self.spark.read.schema(schema).parquet(f"{self.output}/{table_name}")

    @staticmethod
    def upsert_into(table: KeyedTable, aggregate: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts each batch's updated rows of a streaming `aggregate` into `table`."""
        return aggregate.writeStream.outputMode("update").foreachBatch(
            lambda df, batch_id: table.upsert(batch_id, df)
        )

    def start(
        self,
        landing: str,
        trigger_interval: str | None = None,
        max_files: int | None = None,
    ) -> list[StreamingQuery]:
        """Start or resume the queries from their checkpoints, reading at most `max_files` files per batch.

        With a `trigger_interval` such as `"1 minute"`, they run indefinitely. Otherwise they stop once caught up.
        """
        reader = self.spark.readStream
        source = self.source(
            reader.option("maxFilesPerTrigger", max_files) if max_files else reader,
            landing,
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        with default_settings(self.spark, _stream_settings(self.spark)):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.output}/progress/{name}"
                )
                for name, writer in self.writers(source).items()
            ]

    def catch_up(self, landing: str, max_files: int | None = None) -> None:
        """Process the files that have landed since the last run, then stop."""
        queries = self.start(landing, max_files=max_files)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def replay(
        self,
        batches: Sequence[DataFrame],
        land: Callable[[DataFrame, str], None] = write_complete,
    ) -> None:
        """Backfill from stored rows: write each batch with `land`, unless it has already landed, and process it."""
        landing = f"{self.output}/landing"
        batches_by_path = {
            f"{landing}/arrival-{index}": df for index, df in enumerate(batches)
        }
        pending_paths = [
            path for path in batches_by_path if not is_complete(self.spark, path)
        ]
        for path in pending_paths:
            land(batches_by_path[path], path)
            self.catch_up(landing)
        if not pending_paths:
            self.catch_up(landing)


def deduplicate_within_batches(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key within each Arrow batch, as a map-side step before `dropDuplicates`.

    Streaming `dropDuplicates` has no partial aggregation, so it would shuffle all duplicates of a key to one task.
    """
    keys = list(keys)

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(batch.num_rows))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].to_numpy())

    return stream.mapInArrow(keep_first_per_key, stream.schema)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row to arrive for each key, dropping duplicates no matter how late they arrive."""
    return deduplicate_within_batches(stream, keys).dropDuplicates(list(keys))
