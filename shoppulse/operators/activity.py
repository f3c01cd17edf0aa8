"""Daily active devices (DAU) and new devices.

A device is active on day D when it launched with log_date D or when an earlier
run already counted it for D (the seen sets, keyed "dau:" + D). Counts are
distinct devices, so replayed copies never need a dedup shuffle here; every
aggregate is partial (map-side) before its shuffle, which keeps a hot device
from landing whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SET_PREFIX = "dau:"
FIRST_LAUNCH_COLUMNS = ["seq", "mid", "uid", "appid", "area", "os", "ch", "type", "vs",
                        "log_date", "log_hour", "ts"]


def seen_pairs(seen: DataFrame) -> DataFrame:
    """(log_date, mid) pairs of the seen sets; set keys without the prefix are ignored."""
    return (seen.where(F.col("set_key").startswith(SET_PREFIX))
            .select(F.substring(F.col("set_key"), len(SET_PREFIX) + 1, 1 << 30).alias("log_date"),
                    "mid"))


def set_date(set_key: F.Column) -> F.Column:
    """The date of a set, or its whole key when that lacks the prefix."""
    return F.regexp_replace(set_key, f"^{SET_PREFIX}", "")


def set_key(log_date) -> F.Column:
    return F.concat(F.lit(SET_PREFIX), log_date)


def active_pairs(launches: DataFrame, seen: DataFrame) -> DataFrame:
    """(log_date, mid) for every launch and seen entry; may repeat, callers count distinct."""
    return launches.select("log_date", "mid").unionByName(seen_pairs(seen))


def first_launch(launches: DataFrame) -> DataFrame:
    """Each (log_date, mid)'s launch with the smallest (ts, seq), whole.

    A min over a struct led by (ts, seq) is a partial aggregate: each task keeps one
    row per pair before the shuffle, so a device sending a third of all launches
    costs one row per task, not a third of the data in one task.
    """
    others = [c for c in FIRST_LAUNCH_COLUMNS if c not in ("ts", "seq", "log_date", "mid")]
    best = F.min(F.struct("ts", "seq", *others)).alias("b")
    return (launches.groupBy("log_date", "mid").agg(best)
            .select(*[F.col(f"b.{c}").alias(c) if c not in ("log_date", "mid") else F.col(c)
                      for c in FIRST_LAUNCH_COLUMNS]))


def not_seen(launches: DataFrame, seen: DataFrame) -> DataFrame:
    """Launches whose (log_date, mid) is not in the seen sets (exact text match).

    The seen side grows with devices x days; Spark broadcasts it only when its
    measured size is under the broadcast threshold, else it sort-merges.
    """
    return launches.join(seen_pairs(seen), ["log_date", "mid"], "left_anti")


def seen_union(seen: DataFrame, launches: DataFrame) -> DataFrame:
    """Seen sets after adding every launching device to the set of its log date."""
    added = launches.select(set_key(F.col("log_date")).alias("set_key"), "mid")
    return seen.select("set_key", "mid").unionByName(added).distinct()


def dau_by_day(launches: DataFrame, seen: DataFrame) -> DataFrame:
    """log_date, dau: distinct active devices per day."""
    return (active_pairs(launches, seen).groupBy("log_date")
            .agg(F.count_distinct("mid").alias("dau")))


def dau_on(launches: DataFrame, seen: DataFrame, day: str) -> DataFrame:
    """One row, dau: distinct devices active on day (0 when none)."""
    pairs = active_pairs(launches, seen).where(F.col("log_date") == F.lit(day))
    return pairs.agg(F.count_distinct("mid").alias("dau"))


def first_active(launches: DataFrame, seen: DataFrame) -> DataFrame:
    """mid, first_date: each device's first active day."""
    return (active_pairs(launches, seen).groupBy("mid")
            .agg(F.min("log_date").alias("first_date")))


def daily_devices(launches: DataFrame, seen: DataFrame) -> DataFrame:
    """log_date, dau, new_mid: active and new devices of every active day, in one pass.

    Distinct (day, device) pairs are taken once; a pair is new on the device's first day.
    """
    own = Window.partitionBy("mid")
    pairs = active_pairs(launches, seen).distinct().withColumn("first_date", F.min("log_date").over(own))
    return pairs.groupBy("log_date").agg(
        F.count("mid").alias("dau"),
        F.count(F.when(F.col("log_date") == F.col("first_date"), F.col("mid"))).alias("new_mid"))


def new_devices_on(launches: DataFrame, seen: DataFrame, day: str) -> DataFrame:
    """One row, new_mid: devices whose first active day is day (0 when none)."""
    firsts = first_active(launches, seen).where(F.col("first_date") == F.lit(day))
    return firsts.agg(F.count("*").alias("new_mid"))


def dau_by_dimension(launches: DataFrame) -> DataFrame:
    """Devices per (log_date, area, os, ch, vs), each counted once a day by its first launch."""
    firsts = first_launch(launches)
    return (firsts.groupBy("log_date", "area", "os", "ch", "vs")
            .agg(F.count("*").alias("devices")))


def dau_by_hour(launches: DataFrame) -> DataFrame:
    """First launches per (log_date, log_hour)."""
    firsts = first_launch(launches)
    return firsts.groupBy("log_date", "log_hour").agg(F.count("*").alias("first_launches"))


def next_day_retention(launches: DataFrame, seen: DataFrame) -> DataFrame:
    """Per day with new devices: new_mid, returned (active the next calendar day), rate."""
    nxt = (active_pairs(launches, seen).select("mid", F.col("log_date").alias("next_date"))
           .distinct().withColumn("back", F.lit(1)))
    firsts = first_active(launches, seen).withColumn(
        "next_date", F.date_add(F.try_to_date("first_date", "yyyy-MM-dd"), 1).cast("string"))
    out = (firsts.join(nxt, ["mid", "next_date"], "left")
           .groupBy(F.col("first_date").alias("log_date"))
           .agg(F.count("*").alias("new_mid"), F.count("back").alias("returned")))
    return out.withColumn("rate", F.col("returned") / F.col("new_mid"))
