"""Log intake jobs: parse, stamp, route, archive and quarantine raw app logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.operators import logs as L
from shoppulse.session import job_dir, use_utc
from shoppulse.sinks import archive
from shoppulse.sources import tables as T


def startup_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launch rows of the startup topic, one per seq; mid may be null."""
    use_utc(spark)
    return L.one_per_seq(L.startup_rows(T.app_logs(spark, data_dir)))


def event_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event rows of the event topic, one per seq; numeric ids read as text."""
    use_utc(spark)
    return L.one_per_seq(L.event_rows(T.app_logs(spark, data_dir)))


def startup_date_hour(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Each launch's log date and hour of its receive time in zone tz."""
    use_utc(spark)
    return L.startup_day_hour(T.app_logs(spark, data_dir), tz)


def event_date_time(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Each event's log date, hour and time of day of its receive time in zone tz."""
    use_utc(spark)
    return L.event_day_time(T.app_logs(spark, data_dir), tz)


def log_route_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic of every log body: startup only for a type of exactly "startup"."""
    use_utc(spark)
    return L.routed(T.app_logs(spark, data_dir))


def log_stamp_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each body with its ts replaced by the receive time: seq, ts, value."""
    use_utc(spark)
    s = L.stamped(T.app_logs(spark, data_dir)).select("seq", "ts", "value")
    return L.one_per_seq(s)


def log_collect_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stamped bodies with their topic and log date: seq, topic, log_date, value."""
    use_utc(spark)
    s = L.stamped(T.app_logs(spark, data_dir)).select("seq", "topic", "log_date", "value")
    return L.one_per_seq(s)


def log_body_rejects(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Raw logs that cannot be processed: seq, received_at, reason (quarantined to out)."""
    from shoppulse.sinks.tables import replace_table
    use_utc(spark)
    rejected = L.rejects(T.app_logs(spark, data_dir))
    return replace_table(rejected, out) if out else rejected


def log_archive_daily(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write stamped logs as a text archive split by log_date, return it read back."""
    use_utc(spark)
    target = out_dir or job_dir(spark, "log_archive")
    stamped = L.one_per_seq(L.stamped(T.app_logs(spark, data_dir))
                            .select("seq", "log_date", "value"))
    archive.write_archive(stamped, target)
    return archive.read_archive(spark, target)


def replay_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoppulse.operators import traffic
    return (traffic.replay_counts(T.app_logs(spark, data_dir).select("seq"), T.APP_LOGS)
            .unionByName(traffic.replay_counts(T.db_changes(spark, data_dir).select("seq"),
                                               T.DB_CHANGES)))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: rows and rows landing over 10 s, 10 min and 1 h behind the stream."""
    from shoppulse.operators import traffic
    use_utc(spark)
    return traffic.lateness(T.app_logs(spark, data_dir))


def log_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bodies per whole UTC minute and topic."""
    from shoppulse.operators import traffic
    use_utc(spark)
    b = L.one_per_seq(L.bodies(T.app_logs(spark, data_dir)).select("seq", "received_at", "topic"))
    return traffic.log_rate(b)


def device_logs(spark: SparkSession, data_dir: str, extra: list[str] | None = None,
                dedup: bool = True) -> DataFrame:
    """Launches and events with a device (one per seq unless dedup is off)."""
    use_utc(spark)
    d = L.device_logs(T.app_logs(spark, data_dir), extra)
    return L.one_per_seq(d) if dedup else d
