"""Daily active devices: first launches, seen sets, DAU and new devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.operators import activity as A
from shoppulse.operators import logs as L
from shoppulse.session import use_utc
from shoppulse.sinks.tables import replace_table
from shoppulse.sources import tables as T

DEFAULT_DAY = "2024-03-02"


def _launches(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return L.launches(T.app_logs(spark, data_dir))


def dau_first_launch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's earliest whole launch row per day."""
    return A.first_launch(_launches(spark, data_dir))


def dau_anti_join_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches whose device was not already counted on the launch's own day."""
    fresh = A.not_seen(_launches(spark, data_dir), T.dau_seen(spark, data_dir))
    return L.one_per_seq(fresh.select("seq", "mid", "log_date"))


def dau_seen_set_union(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Seen sets after adding every launching device to its log date's set.

    With out, the new sets are written there to replace the old ones.
    """
    sets = A.seen_union(T.dau_seen(spark, data_dir), _launches(spark, data_dir))
    if out:
        return replace_table(sets, out, cluster_by=["set_key", "mid"])
    return sets


def dau_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the daily-active table gains: first launches of pairs not yet seen."""
    firsts = A.first_launch(_launches(spark, data_dir))
    fresh = A.not_seen(firsts, T.dau_seen(spark, data_dir))
    return fresh.select("mid", "uid", "appid", "area", "os", "ch", "type", "vs", "log_date",
                        "log_hour", "ts")


def dau_total(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Distinct devices active on one day (0 when none); only that day's logs are read."""
    use_utc(spark)
    start = F.try_to_date(F.lit(day), "yyyy-MM-dd")
    logs = T.app_logs(spark, data_dir).where((F.col("received_at") >= start.cast("timestamp"))
                                             & (F.col("received_at") < F.date_add(start, 1).cast("timestamp")))
    return A.dau_on(L.launches(logs), T.dau_seen(spark, data_dir), day)


def new_device_total(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Devices whose first active day is the given day (0 when none)."""
    return A.new_devices_on(_launches(spark, data_dir), T.dau_seen(spark, data_dir), day)


def dau_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.dau_by_day(_launches(spark, data_dir), T.dau_seen(spark, data_dir))


def new_devices_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.daily_devices(_launches(spark, data_dir), T.dau_seen(spark, data_dir)).select("log_date", "new_mid")


def dau_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.dau_by_hour(_launches(spark, data_dir))


def dau_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.dau_by_dimension(_launches(spark, data_dir))


def device_next_day_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.next_day_retention(_launches(spark, data_dir), T.dau_seen(spark, data_dir))


def approx_dau_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active devices estimated with HyperLogLog++ (1% standard error)."""
    from shoppulse.operators.sketches import approx_distinct_by
    pairs = A.active_pairs(_launches(spark, data_dir), T.dau_seen(spark, data_dir))
    return approx_distinct_by(pairs, ["log_date"], "mid", "dau_estimate")
