"""Helpers that collect Spark input and shuffle metrics from a temporary event log."""

import json
import tempfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def _collect_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_text().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def count_records_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total number of records read from files by the Spark jobs that `action` triggers."""
    return sum(
        metrics["Input Metrics"]["Records Read"]
        for metrics in _collect_task_metrics(spark, action)
    )


def shuffle_records_per_task(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Return the number of shuffle records read by each task that `action` triggers."""
    return [
        metrics["Shuffle Read Metrics"]["Total Records Read"]
        for metrics in _collect_task_metrics(spark, action)
    ]
