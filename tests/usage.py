"""Collect Spark task input and shuffle metrics for a block of code."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


@dataclass
class TaskMetrics:
    """Input and shuffle write totals, plus the maximum shuffle records read by a single task."""

    read_rows: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    task_rows: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[TaskMetrics]:
    """Record a Spark event log during a `with` block and populate the yielded metrics on exit."""
    sc = spark._jsc.sc()
    jvm = spark._jvm
    metrics = TaskMetrics()
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "usage",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        for line in Path(log_dir, "usage").read_text().splitlines():
            if task := json.loads(line).get("Task Metrics"):
                shuffle_read_rows = task["Shuffle Read Metrics"]["Total Records Read"]
                metrics.read_rows += task["Input Metrics"]["Records Read"]
                metrics.shuffled_rows += task["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics.shuffled_bytes += task["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                metrics.task_rows = max(metrics.task_rows, shuffle_read_rows)
