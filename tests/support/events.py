"""Helpers for reading task metrics from the Spark event log."""

from __future__ import annotations

import json
import os
import time
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

# Query plans and task start events would bloat the log and contain no per-task read metrics.
_EXCLUDED_EVENTS = (
    "SparkListenerSQLExecutionStart",
    "SparkListenerSQLAdaptiveExecutionUpdate",
    "SparkListenerSQLAdaptiveSQLMetricUpdates",
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
    "SparkListenerTaskStart",
)


def event_log_settings(log_dir: Path) -> dict[str, str]:
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.eventLog.excludedPatterns": ",".join(_EXCLUDED_EVENTS),
    }


@contextmanager
def recorded_tasks(spark) -> Iterator[list[dict]]:
    """Yield a list that is populated on exit with the end event of each task run in the block."""
    sc, tasks = spark.sparkContext, []
    (log_path,) = Path(sc.getConf().get("spark.eventLog.dir")).glob(
        f"{sc.applicationId}*"
    )
    with log_path.open("rb") as log_file:
        log_file.seek(0, os.SEEK_END)
        _sync_and_read_event_log(spark, log_file)
        yield tasks
        lines = _sync_and_read_event_log(spark, log_file).splitlines()
    tasks += (
        json.loads(line) for line in lines if b'"Event":"SparkListenerTaskEnd"' in line
    )


def rows_per_task(tasks: list[dict], metric_group: str, metric: str) -> list[list[int]]:
    """Return the per-task values of a metric, grouped by stage."""
    values_by_stage = defaultdict(list)
    for task in tasks:
        if "Task Metrics" in task:
            values_by_stage[task["Stage ID"]].append(
                task["Task Metrics"][metric_group][metric]
            )
    return list(values_by_stage.values())


def _sync_and_read_event_log(spark, log_file) -> bytes:
    """Run a marker job and read up to it, polling because the log is written asynchronously."""
    marker = uuid4().hex
    content = b""
    deadline = time.monotonic() + 60
    spark.sparkContext.setJobDescription(marker)
    spark.range(1).collect()
    spark.sparkContext.setJobDescription(None)
    while marker.encode() not in content:
        assert time.monotonic() < deadline, "The event log is not being written"
        time.sleep(0.05)
        content += log_file.read()
    return content.partition(marker.encode())[0]
