"""Coupon-abuse alert jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.operators import alerts as AL
from shoppulse.operators import logs as L
from shoppulse.operators.reviews import latest_verdicts, pending_evidence
from shoppulse.operators.traffic import landing_lags
from shoppulse.plans.orders import order_table
from shoppulse.sinks.tables import current_version, write_version
from shoppulse.session import use_utc
from shoppulse.sources import tables as T


def _events(spark: SparkSession, data_dir: str, dedup: bool) -> DataFrame:
    use_utc(spark)
    ev = L.events(T.app_logs(spark, data_dir), extra=["itemid"])
    return L.one_per_seq(ev) if dedup else ev


def alert_sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per device and 5-minute window sliding by 5 seconds."""
    return AL.window_counts(_events(spark, data_dir, dedup=True))


def alert_device_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return AL.evidence(_events(spark, data_dir, dedup=True))


def alert_rule_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    # Distinct accounts and "any click" cannot change with replayed copies: no dedup.
    return AL.alerting_windows(_events(spark, data_dir, dedup=False))


def alert_minute_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return AL.keyed(AL.alerting_windows(_events(spark, data_dir, dedup=False)))


def alert_once_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return AL.once_per_minute(AL.alerting_windows(_events(spark, data_dir, dedup=False)))


def coupon_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored alert documents: alert_id, mid, uids, item_ids, events, ts."""
    return AL.alert_documents(_events(spark, data_dir, dedup=True))


def coupon_alert_backfill(spark: SparkSession, data_dir: str, first_day: str = "2024-03-01",
                          last_day: str = "2024-03-14", index_out: str | None = None) -> DataFrame:
    """Alerts whose time falls in [first_day, last_day], computed over the whole log.

    Windows that cross the range edges see all their events, since the rule runs
    over the whole log before the range is cut. With index_out, these alerts are merged
    by id into the index there, which starts from the existing documents; rerunning, or
    running overlapping ranges in any order, leaves the same index.
    """
    docs = coupon_alerts(spark, data_dir)
    lo = F.unix_millis(F.to_timestamp(F.lit(first_day), "yyyy-MM-dd"))
    hi = F.unix_millis(F.to_timestamp(F.lit(last_day), "yyyy-MM-dd")) + F.lit(86_400_000)
    picked = docs.where((F.col("ts") >= lo) & (F.col("ts") < hi))
    if index_out:
        write_version(AL.merge_index(picked, _index(spark, data_dir, index_out)), index_out, ["doc_id"])
    return picked


def alert_index_upsert(spark: SparkSession, data_dir: str, index_out: str | None = None) -> DataFrame:
    """The alert index after merging the new alerts into the existing documents.

    With index_out they are merged into the index there, clustered by doc_id.
    """
    merged = AL.merge_index(coupon_alerts(spark, data_dir), _index(spark, data_dir, index_out))
    return write_version(merged, index_out, ["doc_id"]) if index_out else merged


def _index(spark: SparkSession, data_dir: str, index_out: str | None) -> DataFrame:
    """The index at index_out if there is one yet, else the existing documents."""
    written = current_version(spark, index_out) if index_out else None
    return T.alert_docs(spark, data_dir) if written is None else written


def alert_promptness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every stored alert the log whose landing completed it, and how late that log was."""
    raised = AL.raised_by(_events(spark, data_dir, dedup=False))
    lags = landing_lags(T.app_logs(spark, data_dir)).select(F.col("seq").alias("raised_seq"), F.floor(F.col("lag_us") / 1000).alias("lag_ms"))
    return raised.join(lags, "raised_seq").select("alert_id", "mid", "raised_seq", "lag_ms")


def alerts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = alert_once_per_minute(spark, data_dir)
    return AL.daily_alerts(stored)


def alert_device_ranking(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return AL.device_ranking(alert_once_per_minute(spark, data_dir), k)


def coupon_burst_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return AL.burst_devices(_events(spark, data_dir, dedup=False))


def alert_review_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewed devices per verdict and how many of them the rule alerted."""
    verdicts = latest_verdicts(T.device_reviews(spark, data_dir))
    alerted = alert_once_per_minute(spark, data_dir).select("mid").distinct() \
        .withColumn("alerted", F.lit(1))
    j = verdicts.join(alerted, "mid", "left")
    return j.groupBy("verdict").agg(F.count("*").alias("devices"),
                                    F.count("alerted").alias("alerted"))


def alert_index_compaction(spark: SparkSession, data_dir: str, index_out: str | None = None) -> DataFrame:
    """The alert index from its many batch folders: one document per id and all without one.

    With index_out it is written there as a new version; the old one stays readable until then.
    """
    index = AL.compacted(T.alert_batches(spark, data_dir))
    return write_version(index, index_out, ["write_id"]) if index_out else index


def alerted_account_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the accounts named in coupon-abuse alerts have ordered."""
    return AL.account_orders(coupon_alerts(spark, data_dir), order_table(spark, data_dir))


def pending_review_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the stored tables tell about each device that awaits a fraud verdict: alerts, accounts and orders."""
    use_utc(spark)
    logs = L.device_logs(T.app_logs(spark, data_dir))
    return pending_evidence(T.device_reviews(spark, data_dir), AL.compacted(T.alert_batches(spark, data_dir)),
                            logs.select("mid", "uid"), order_table(spark, data_dir))
