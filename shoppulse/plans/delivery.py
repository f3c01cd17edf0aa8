"""Live jobs run over all landed logs and shop changes: topics, sessions and sales."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoppulse.plans.serving import feeds
from shoppulse.session import job_dir
from shoppulse.streaming import sales, sessions, topics


def _finish(jobs: Iterable[StreamingQuery]) -> None:
    """Wait for jobs that run side by side; if one fails, the others are stopped."""
    running = []
    try:
        running.extend(jobs)
        for job in running:
            job.awaitTermination()
    finally:
        for job in running:
            job.stop()


def deliver(spark: SparkSession, logs: DataFrame, changes: DataFrame, out: str) -> None:
    """Publish what has landed of both feeds and load all topics, from where an earlier run stopped.

    Both feeds are published side by side, then all topics are loaded side by side.
    """
    _finish(topics.publish_stream(source, messages, f"{out}/topics/{name}", f"{out}/progress/{name}", "available_now")
            for source, messages, name in ((logs, topics.log_messages, "logs"), (changes, topics.change_messages, "changes")))
    roots = {topic: f"{out}/topics/{'changes' if topic in (topics.ORDER_TOPIC, topics.USER_TOPIC) else 'logs'}" for topic in topics.TOPICS}
    _finish(topics.load_stream(topics.read_topic(spark, root, topic), topic, out, f"{out}/progress/{topic}", "available_now")
            for topic, root in roots.items())


def delivery_audit(spark: SparkSession, out: str) -> DataFrame:
    """topic, published, accepted, rejected of what went through the topics in out."""
    return topics.delivery(spark, [f"{out}/topics/logs", f"{out}/topics/changes"], out)


def topic_delivery_audit(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Carry all logs and shop changes through the topics to their loads and account for every message."""
    folder = out or job_dir(spark, "delivery")
    deliver(spark, *feeds(spark, data_dir), folder)
    return delivery_audit(spark, folder)


def device_sessions_stream(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The session table that the live job leaves after reading all logs."""
    folder = out or job_dir(spark, "sessions")
    logs, _ = feeds(spark, data_dir)
    sessions.device_sessions_stream(logs, folder, f"{folder}/progress", "available_now").awaitTermination()
    return sessions.read_sessions(spark, folder)


def sale_detail_stream(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The sales table that the live job leaves: order lines with their order and buyer."""
    folder = out or job_dir(spark, "sales")
    _, changes = feeds(spark, data_dir)
    sales.sale_detail_stream(changes, folder, f"{folder}/progress", "available_now").awaitTermination()
    return sales.read_sales(spark, folder)
