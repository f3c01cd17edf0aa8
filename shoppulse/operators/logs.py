"""Raw app logs: stamp, route, parse into launches and events, quarantine rejects.

A raw log is (seq, received_at, value). Replays repeat a seq with an identical
row. Counting jobs drop those copies with ``one_per_seq`` after projecting to the
columns they need, so the dedup shuffle moves narrow rows; jobs whose result is
a min, max or distinct set skip it, since copies cannot change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.functions import json_body as jb
from shoppulse.functions.times import day_of, epoch_ms, hour_of, time_of, utc_day

LAUNCH_FIELDS = ["mid", "uid", "appid", "area", "os", "ch", "vs", "type"]
EVENT_FIELDS = ["mid", "uid", "appid", "area", "os", "ch", "type", "evid", "pgid", "npgid",
                "itemid"]


def one_per_seq(df: DataFrame) -> DataFrame:
    """Drop replayed copies: rows that share a seq are identical, keep one."""
    return df.dropDuplicates(["seq"])


def bodies(raw: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Logs whose value is one JSON object: seq, received_at, ts, topic and the named keys.

    Keys are read by a generator. Filters on its output cannot be pushed below it, so
    each text is parsed once per read.
    """
    keys = ["type"] + [n for n in (names or []) if n != "type"]
    rows = raw.select("seq", "received_at", "value",
                      F.inline(jb.body_fields(F.col("value"), keys)).alias(*keys, "_end")).drop("_end")
    return (rows.withColumn("ts", epoch_ms(F.col("received_at")))
            .withColumn("topic", jb.topic_from_type(F.col("type"))))


def startup_rows(raw: DataFrame) -> DataFrame:
    """Launch rows: seq, mid, uid, appid, area, os, ch, vs, type, ts (mid may be null)."""
    b = bodies(raw, LAUNCH_FIELDS).where(F.col("topic") == jb.STARTUP_TOPIC)
    return b.select("seq", *LAUNCH_FIELDS, "ts")


def event_rows(raw: DataFrame) -> DataFrame:
    """Event rows: every body not routed to startup, numeric ids read as text."""
    b = bodies(raw, EVENT_FIELDS).where(F.col("topic") == jb.EVENT_TOPIC)
    return b.select("seq", *EVENT_FIELDS, "ts")


def device_logs(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Launches and events with a device: seq, received_at, ts, log_date, topic, mid, uid, ...

    One parse serves both kinds; ``extra`` names further body keys to read.
    """
    names = ["mid", "uid"] + [n for n in (extra or []) if n not in ("mid", "uid")]
    b = bodies(raw, names).where(F.col("mid").isNotNull())
    return b.select("seq", "received_at", "ts", utc_day(F.col("received_at")).alias("log_date"),
                    "topic", *names)


def launches(raw: DataFrame, tz: str = "UTC") -> DataFrame:
    """Launches with a device, with log_date and log_hour of the receive time."""
    rows = startup_rows(raw).where(F.col("mid").isNotNull())
    return rows.select("seq", *LAUNCH_FIELDS, "ts",
                       day_of(F.col("ts"), tz).alias("log_date"),
                       hour_of(F.col("ts"), tz).alias("log_hour"))


def events(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Events with a device: seq, received_at, ts, log_date, mid, uid, evid and ``extra`` keys."""
    names = ["mid", "uid", "evid"] + [n for n in (extra or []) if n not in ("mid", "uid", "evid")]
    b = bodies(raw, names).where((F.col("topic") == jb.EVENT_TOPIC) & F.col("mid").isNotNull())
    return b.select("seq", "received_at", "ts", utc_day(F.col("received_at")).alias("log_date"),
                    *names)


def startup_day_hour(raw: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per launch seq: log_date and log_hour of its receive time in zone tz."""
    rows = one_per_seq(startup_rows(raw).select("seq", "ts"))
    return rows.select("seq", day_of(F.col("ts"), tz).alias("log_date"),
                       hour_of(F.col("ts"), tz).alias("log_hour"))


def event_day_time(raw: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per event seq: log_date, log_hour and log_time (HH:mm:ss) of its receive time."""
    rows = one_per_seq(event_rows(raw).select("seq", "ts"))
    return rows.select("seq", day_of(F.col("ts"), tz).alias("log_date"),
                       hour_of(F.col("ts"), tz).alias("log_hour"),
                       time_of(F.col("ts"), tz).alias("log_time"))


def routed(raw: DataFrame) -> DataFrame:
    """seq and topic of every body."""
    return one_per_seq(bodies(raw).select("seq", "topic"))


def stamped(raw: DataFrame) -> DataFrame:
    """Every body with key ts set to the receive time: seq, ts, topic, log_date, value."""
    # Of a key that a body repeats, the last value counts.
    raw.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    b = bodies(raw)
    return b.select("seq", "ts", "topic", utc_day(F.col("received_at")).alias("log_date"),
                    jb.stamp_ts(F.parse_json("value"), F.col("ts")).alias("value"))


def rejects(raw: DataFrame) -> DataFrame:
    """Raw logs that cannot be used: seq, received_at, reason (null, not_json, not_object, no_mid)."""
    raw.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    read = raw.select("seq", "received_at", "value", jb.body_fields(F.col("value"), ["mid"]).alias("fields"))
    out = read.select("seq", "received_at", jb.reject_reason(F.col("value"), F.col("fields")).alias("reason"))
    return one_per_seq(out.where(F.col("reason").isNotNull()))


def body_rejects(raw: DataFrame) -> DataFrame:
    """Raw logs without a body (reasons null, not_json, not_object): seq, received_at, reason."""
    r = rejects(raw)
    return r.where(F.col("reason") != jb.REASON_NO_MID)
