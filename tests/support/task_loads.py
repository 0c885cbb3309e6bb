"""Measure shuffle skew across a job's tasks using the Spark event log."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Mapping
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame

from spokewise import build_session
from spokewise.catalog import JOBS
from spokewise.operators.skew import HOT_KEY_ROWS_SETTING
from tests.support.settings import changed_settings


class TaskLoad(NamedTuple):
    """Shuffle read, shuffle write and output record counts for one task."""

    read: int
    shuffled: int
    stored: int


class JobRun(NamedTuple):
    """A job with its source, session settings, options and an optional `before` setup hook."""

    job: str | Callable[..., DataFrame]
    source: Path
    settings: Mapping[str, object] = {}
    options: Mapping[str, object] = {}
    before: Callable[[], None] | None = None


def measure_task_loads(
    runs: Mapping[str, JobRun], scratch: Path
) -> dict[str, list[list[TaskLoad]]]:
    """Return per-task record counts, grouped by run and stage.

    The runs share a dedicated process and Spark session. Automatic broadcasts and adaptive
    execution are disabled unless a run overrides them, to isolate the jobs' own skew handling.
    """
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        return pool.submit(_measure_runs, runs, scratch).result()


def _measure_runs(
    runs: Mapping[str, JobRun], scratch: Path
) -> dict[str, list[list[TaskLoad]]]:
    (scratch / "events").mkdir()
    spark = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.checkpoint.dir": str(scratch / "shared"),
            "spark.sql.warehouse.dir": str(scratch / "warehouse"),
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.adaptive.streaming.stateless.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            HOT_KEY_ROWS_SETTING: "500",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(scratch / "events"),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    for name, run in runs.items():
        if run.before:
            run.before()
        spark.sparkContext.setLocalProperty("measured", name)
        with changed_settings(spark, run.settings):
            job = run.job if callable(run.job) else JOBS[run.job]
            result = job(spark, run.source, **run.options)
            result.write.format("noop").mode("append").save()
    spark.stop()

    run_by_stage = {}
    loads = defaultdict(lambda: defaultdict(list))
    (event_log_path,) = (scratch / "events").glob("[!.]*")
    with open(event_log_path) as lines:
        for event in map(json.loads, lines):
            if event["Event"] == "SparkListenerStageSubmitted":
                run_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"][
                    "measured"
                ]
            elif event["Event"] == "SparkListenerTaskEnd":
                stage_id, metrics = event["Stage ID"], event["Task Metrics"]
                load = TaskLoad(
                    metrics["Shuffle Read Metrics"]["Total Records Read"],
                    metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
                    metrics["Output Metrics"]["Records Written"],
                )
                loads[run_by_stage[stage_id]][stage_id].append(load)
    return {name: list(stages.values()) for name, stages in loads.items()}
