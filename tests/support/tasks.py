"""Collect a job's task metrics from the Spark event log."""

import json
from collections.abc import Callable
from pathlib import Path


def collect_task_metrics(spark, log_dir: Path, job: Callable[[], object]) -> list[dict]:
    """Run a job, logging events to a new ``log_dir``, and return the metrics of every task."""
    log_dir.mkdir()
    jvm, spark_context = spark._jvm, spark._jsc.sc()
    conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    spark_context.listenerBus().waitUntilEmpty()
    spark_context.addSparkListener(listener)
    try:
        job()
        spark_context.listenerBus().waitUntilEmpty()
    finally:
        spark_context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_bytes().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]
