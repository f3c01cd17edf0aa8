"""Feed health: replays, lateness and log rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions.times import utc_day

# Rows per block when computing the running maximum of received_at in seq order.
LATENESS_BLOCK = 1 << 20


def replay_counts(df: DataFrame, source: str) -> DataFrame:
    """source, total_rows, distinct_seq, extra_rows for one feed."""
    out = df.agg(F.count("*").alias("total_rows"), F.count_distinct("seq").alias("distinct_seq"))
    return out.select(F.lit(source).alias("source"), "total_rows", "distinct_seq",
                      (F.col("total_rows") - F.col("distinct_seq")).alias("extra_rows"))


def landing_lags(raw: DataFrame, block: int = LATENESS_BLOCK) -> DataFrame:
    """seq, received_at and lag_us, how late each log landed.

    A row's lag is the largest received_at among rows with a smaller seq minus its
    own. The running maximum in seq order is split in two levels: a window inside
    each block of ``block`` consecutive seqs, plus the maximum of all earlier blocks
    from a small per-block table. No task ever holds more than one block.
    """
    rows = raw.select("seq", "received_at").dropDuplicates(["seq"])
    rows = rows.withColumn("blk", F.floor(F.col("seq") / block))
    per_block = rows.groupBy("blk").agg(F.max("received_at").alias("blk_max"))
    wb = Window.orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    before = per_block.select("blk", F.max("blk_max").over(wb).alias("prior_max"))
    wi = Window.partitionBy("blk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inner_max", F.max("received_at").over(wi))
    rows = rows.join(before, "blk", "left")
    ahead = F.greatest(F.col("inner_max"), F.col("prior_max"))
    lag_us = F.greatest(F.coalesce(F.unix_micros(ahead) - F.unix_micros(F.col("received_at")),
                                   F.lit(0)), F.lit(0))
    return rows.select("seq", "received_at", lag_us.alias("lag_us"))


def lateness(raw: DataFrame, block: int = LATENESS_BLOCK) -> DataFrame:
    """Per UTC date: rows and how many land more than 10 s, 10 min and 1 h late."""
    rows = landing_lags(raw, block).select(utc_day(F.col("received_at")).alias("log_date"), "lag_us")
    return rows.groupBy("log_date").agg(
        F.count("*").alias("rows"),
        F.count(F.when(F.col("lag_us") > 10 * 1_000_000, 1)).alias("late_10s"),
        F.count(F.when(F.col("lag_us") > 600 * 1_000_000, 1)).alias("late_10min"),
        F.count(F.when(F.col("lag_us") > 3600 * 1_000_000, 1)).alias("late_1h"))


def log_rate(routed: DataFrame) -> DataFrame:
    """window_start, topic, logs: bodies per whole UTC minute and topic."""
    w = F.window("received_at", "1 minute")
    return (routed.groupBy(w.alias("w"), "topic").agg(F.count("*").alias("logs"))
            .select(F.col("w.start").alias("window_start"), "topic", "logs"))
