"""Read executed plans and task metrics from the test session's Spark event log."""

import json
import re
from collections import defaultdict
from pathlib import Path

UNSCALABLE_PLAN_PATTERNS = {
    "a cross join": r"CartesianProduct|BroadcastNestedLoopJoin",
    "Python on the executors": r"EvalPython|InArrow|InPandas",
    "a window over all rows": r"windowspecdefinition\((specifiedwindowframe|[^,]+ (ASC|DESC))",
}


def build_event_log_config(log_dir: Path) -> dict[str, str]:
    """Return Spark config for a single uncompressed event log that omits large, unused events."""
    excluded_events = [
        "SparkListenerTaskStart",
        "SparkListenerStageSubmitted",
        "SparkListenerStageCompleted",
        "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
    ]
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(excluded_events),
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.maxMetadataStringLength": "1000",
    }


class SparkEventLog:
    """Reader for the Spark events logged after this object is created."""

    def __init__(self, spark):
        self._listeners = spark.sparkContext._jsc.sc().listenerBus()
        [self._file] = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
        self._listeners.waitUntilEmpty()
        self._start = self._file.stat().st_size

    def plans(self) -> list[str]:
        """Return the physical plan of every action, including writes and intermediate steps."""
        return [
            event["physicalPlanDescription"]
            for event in self._named("SQLExecutionStart")
        ]

    def unscalable_steps(self) -> list[str]:
        plans = "\n".join(self.plans())
        assert plans
        return [
            step
            for step, pattern in UNSCALABLE_PLAN_PATTERNS.items()
            if re.search(pattern, plans)
        ]

    def job_count(self) -> int:
        return len(self._named("JobEnd"))

    def rows_shuffled(self) -> int:
        task_metrics = filter(
            None, (event.get("Task Metrics") for event in self._named("TaskEnd"))
        )
        return sum(
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            for metrics in task_metrics
        )

    def rows_written(self) -> list[list[int]]:
        """Return the number of shuffle and output rows written by each task, grouped by stage."""
        counts_by_stage = defaultdict(list)
        for event in self._named("TaskEnd"):
            if metrics := event.get("Task Metrics"):
                shuffle_records = metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                output_records = metrics["Output Metrics"]["Records Written"]
                counts_by_stage[event["Stage ID"]].append(
                    shuffle_records + output_records
                )
        return list(counts_by_stage.values())

    def _named(self, event_type: str) -> list[dict]:
        self._listeners.waitUntilEmpty()
        prefix_pattern = re.compile(
            rf'{{"Event":"[\w.]*SparkListener{event_type}"'.encode()
        )
        with self._file.open("rb") as log:
            log.seek(self._start)
            return [
                json.loads(line)
                for line in log
                if prefix_pattern.match(line) and line[-1:] == b"\n"
            ]
