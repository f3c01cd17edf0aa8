"""Device and account profiles over launches and events."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions.json_body import STARTUP_TOPIC

SESSION_GAP_MS = 30 * 60 * 1000


def activity_summary(logs: DataFrame) -> DataFrame:
    """Per mid: first_seen, last_seen, active_days, launches, events, accounts.

    logs are device logs one per seq (see logs.device_logs).
    """
    is_launch = F.col("topic") == STARTUP_TOPIC
    return logs.groupBy("mid").agg(
        F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen"),
        F.count_distinct("log_date").cast("int").alias("active_days"),
        F.count(F.when(is_launch, 1)).alias("launches"),
        F.count(F.when(~is_launch, 1)).alias("events"),
        F.count_distinct("uid").alias("accounts"))


def daily_accounts(logs: DataFrame) -> DataFrame:
    """Per (log_date, mid): accounts (distinct non-null uid), logs, guest_logs."""
    return logs.groupBy("log_date", "mid").agg(
        F.count_distinct("uid").alias("accounts"), F.count("*").alias("logs"),
        F.count(F.when(F.col("uid").isNull(), 1)).alias("guest_logs"))


def account_fanout(logs: DataFrame) -> DataFrame:
    """Per non-null uid: devices, logs, first_seen."""
    return (logs.where(F.col("uid").isNotNull()).groupBy("uid")
            .agg(F.count_distinct("mid").alias("devices"), F.count("*").alias("logs"),
                 F.min("received_at").alias("first_seen")))


def event_counts(events: DataFrame) -> DataFrame:
    """Per (log_date, evid): events and distinct devices; a null evid is its own group."""
    return events.groupBy("log_date", "evid").agg(F.count("*").alias("events"),
                                                  F.count_distinct("mid").alias("devices"))


def page_transitions(events: DataFrame) -> DataFrame:
    """Per (pgid, npgid): transitions and distinct devices."""
    return events.groupBy("pgid", "npgid").agg(F.count("*").alias("transitions"),
                                               F.count_distinct("mid").alias("devices"))


def top_coupon_items(events: DataFrame, k: int = 10) -> DataFrame:
    """Per log_date, the k items most taken as coupons: log_date, rank, itemid, coupons.

    Counts are one row per (day, item) after a partial aggregate, so the ranking
    window sorts items, never raw events.
    """
    counts = (events.where((F.col("evid") == "coupon") & F.col("itemid").isNotNull())
              .groupBy("log_date", "itemid").agg(F.count("*").alias("coupons")))
    w = Window.partitionBy("log_date").orderBy(F.col("coupons").desc(), F.col("itemid").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("log_date", "rank", "itemid", "coupons")


def session_slot(gap_ms: int = SESSION_GAP_MS) -> Column:
    """The slot, gap_ms long, in which a log was received."""
    return F.floor(F.unix_micros(F.col("received_at")) / (gap_ms * 1000))


def with_session(slots: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Number the sessions of each device: adds session to rows of mid, slot, start and end."""
    w = Window.partitionBy("mid").orderBy("slot")
    prev_end = F.lag("end").over(w)
    # A gap of more than gap_ms (at microsecond precision) starts a new session.
    new = prev_end.isNull() | ((F.unix_micros(F.col("start")) - F.unix_micros(prev_end))
                               > gap_ms * 1000)
    slots = slots.withColumn("is_new", new.cast("int"))
    return slots.withColumn("session", F.sum("is_new").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def account_slots(logs: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Per (mid, slot, uid): start, end, logs, launches. Sessions can be told from these rows alone.

    Any two logs of one slot are less than gap_ms apart, so a session never splits a slot.
    """
    is_launch = F.col("topic") == STARTUP_TOPIC
    return logs.groupBy("mid", session_slot(gap_ms).alias("slot"), "uid").agg(
        F.min("received_at").alias("start"), F.max("received_at").alias("end"),
        F.count("*").alias("logs"), F.count(F.when(is_launch, 1)).alias("launches"))


def sessions_of_slots(accounts: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions per device from its ``account_slots``, which are read twice.

    Only slots, bounded by the time span rather than the traffic, are ordered per device; a
    device sending a third of all logs therefore never sorts its raw logs in one task.
    """
    slots = with_session(accounts.groupBy("mid", "slot").agg(
        F.min("start").alias("start"), F.max("end").alias("end"),
        F.sum("logs").alias("logs"), F.sum("launches").alias("launches")), gap_ms)
    per_session = slots.groupBy("mid", "session").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"),
        F.sum("logs").alias("logs"), F.sum("launches").alias("launches"))
    named = (accounts.where(F.col("uid").isNotNull()).select("mid", "slot", "uid")
             .join(slots.select("mid", "slot", "session"), ["mid", "slot"])
             .groupBy("mid", "session").agg(F.count_distinct("uid").alias("accounts")))
    out = per_session.join(named, ["mid", "session"], "left")
    return out.select("mid", "session_start", "session_end", "logs", "launches",
                      F.coalesce(F.col("accounts"), F.lit(0)).alias("accounts"))


def sessions(logs: DataFrame, gap_ms: int = SESSION_GAP_MS,
             keep: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Sessions per device: runs of logs each at most gap_ms after the previous one.

    ``keep`` may store the slots (say, persist them), so that the logs are read only once.
    """
    slots = account_slots(logs, gap_ms)
    return sessions_of_slots(keep(slots) if keep else slots, gap_ms)
