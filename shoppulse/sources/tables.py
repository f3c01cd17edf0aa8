"""Table readers. Every table is one Parquet dataset under a data folder.

Readers return plain scans so that Catalyst can prune columns and push filters
into the Parquet reader; nothing is cached or collected here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

APP_LOGS = "app_logs"
DB_CHANGES = "db_changes"
DAU_SEEN = "dau_seen"
ALERT_DOCS = "alert_docs"
ALERT_BATCHES = "alert_batches"
DEVICE_REVIEWS = "device_reviews"
DASHBOARD_REQUESTS = "dashboard_requests"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str, name: str, partitions: int | None = None) -> DataFrame:
    """A raw feed. ``partitions`` deals its rows over that many tasks before they are parsed.

    Only a feed stored as few large row groups gains from that; it costs a shuffle.
    """
    feed = read_table(spark, data_dir, name)
    return feed.repartition(partitions) if partitions else feed


def app_logs(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Raw app logs: seq, received_at, value (the body text)."""
    return read_feed(spark, data_dir, APP_LOGS, partitions)


def db_changes(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Decoded change entries of the shop database, in binlog order by seq."""
    return read_feed(spark, data_dir, DB_CHANGES, partitions)


def dau_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices already counted per day by earlier runs: set_key, mid."""
    return read_table(spark, data_dir, DAU_SEEN)


def alert_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents already in the coupon-abuse alert index."""
    return read_table(spark, data_dir, ALERT_DOCS)


def device_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manual fraud reviews of devices."""
    return read_table(spark, data_dir, DEVICE_REVIEWS)


def dashboard_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard questions: request_id, metric_id, req_date, asked_at."""
    return read_table(spark, data_dir, DASHBOARD_REQUESTS)


def alert_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert documents as the live alert job wrote them, write by write."""
    return read_table(spark, data_dir, ALERT_BATCHES)
