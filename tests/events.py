"""Capture Spark metrics and executed plans for a block of code using a temporary event log listener."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession

LOG_SETTINGS = {
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
}
WRAPPER_NODES = (
    "WholeStageCodegen",
    "InputAdapter",
    "ShuffleQueryStage",
    "AQEShuffleRead",
)
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@dataclass
class EventLog:
    """Input and shuffle write metrics, the job count, and the final physical plan of each SQL execution."""

    rows_read: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0
    jobs: int = 0
    plans: dict[int, dict] = field(default_factory=dict)

    def add(self, event: dict) -> None:
        self.jobs += event["Event"] == "SparkListenerJobStart"
        if "sparkPlanInfo" in event:
            self.plans[event["executionId"]] = event["sparkPlanInfo"]
        if metrics := event.get("Task Metrics"):
            self.rows_read += metrics["Input Metrics"]["Records Read"]
            self.rows_shuffled += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            self.bytes_shuffled += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]

    def unscalable_steps(self) -> list[str]:
        """Return any cross joins, row-at-a-time Python UDFs, and single-partition sorts or windows in the plans."""
        return [
            operator
            for plan in self.plans.values()
            for operator in _find_unscalable_operators(plan)
        ]


@contextmanager
def event_log(spark: SparkSession, folder: Path) -> Iterator[EventLog]:
    """Log Spark events within the context to a file in ``folder``. The yielded ``EventLog`` is populated on exit."""
    jvm = spark._jvm
    spark_context = spark._jsc.sc()
    log_name = uuid4().hex
    log = EventLog()
    spark_conf = spark_context.getConf()
    for setting in LOG_SETTINGS.items():
        spark_conf.set(*setting)
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        spark_conf,
    )
    listener.start()
    spark_context.listenerBus().waitUntilEmpty(60_000)
    spark_context.addSparkListener(listener)
    try:
        yield log
    finally:
        spark_context.listenerBus().waitUntilEmpty(60_000)
        spark_context.removeSparkListener(listener)
        listener.stop()
    with (folder / log_name).open(encoding="utf-8") as log_file:
        for line in log_file:
            log.add(json.loads(line))


def _find_unscalable_operators(node: dict) -> Iterator[str]:
    if node["nodeName"] in UNSCALABLE_OPERATORS:
        yield node["simpleString"]
    for child in node["children"]:
        yield from _find_unscalable_operators(child)
        while child["nodeName"].startswith(WRAPPER_NODES):
            child = child["children"][0]
        if node["nodeName"] in ("Sort", "Window") and child["simpleString"].startswith(
            "Exchange SinglePartition"
        ):
            yield node["simpleString"]
