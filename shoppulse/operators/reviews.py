"""Manual fraud reviews of devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERDICTS = ["fraud", "ok"]


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """mid, verdict: each device's latest review by (reviewed_at, review_id) with a
    verdict that, trimmed and lower-cased, is fraud or ok."""
    v = F.lower(F.trim(F.col("verdict")))
    r = reviews.select("mid", "reviewed_at", "review_id", v.alias("v")).where(F.col("v").isin(VERDICTS))
    last = r.groupBy("mid").agg(F.max(F.struct("reviewed_at", "review_id", "v")).alias("x"))
    return last.select("mid", F.col("x.v").alias("verdict"))


def pending_evidence(reviews: DataFrame, alerts: DataFrame, used: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per review without a verdict, with what is known about its device.

    alerts: documents with mid and ts; used: mid, uid of the device logs (copies do no harm);
    orders: user_id and the exact amount. Adds last_verdict, alerts, last_alert_ts, accounts, orders
    and amount; counts are 0 and the others null where nothing is found.
    """
    pending = reviews.where(F.col("verdict").isNull()).select("review_id", "mid", "reviewed_at")
    devices = pending.select("mid").distinct()
    alerted = (alerts.join(devices, "mid", "left_semi").groupBy("mid")
               .agg(F.count("*").alias("alerts"), F.max("ts").alias("last_alert_ts")))
    accounts = used.where(F.col("uid").isNotNull()).join(devices, "mid", "left_semi").distinct()
    bought = (orders.groupBy(F.col("user_id").alias("uid"))
              .agg(F.count("*").alias("orders"), F.sum("amount").alias("amount")))
    evidence = (accounts.join(bought, "uid", "left").groupBy("mid")
                .agg(F.count("*").alias("accounts"), F.sum("orders").alias("orders"), F.sum("amount").alias("amount")))
    verdicts = latest_verdicts(reviews).withColumnRenamed("verdict", "last_verdict")
    out = pending.join(verdicts, "mid", "left").join(alerted, "mid", "left").join(evidence, "mid", "left")
    zero = F.lit(0).cast("long")
    return out.select("review_id", "mid", "reviewed_at", "last_verdict", F.coalesce("alerts", zero).alias("alerts"), "last_alert_ts",
                      F.coalesce("accounts", zero).alias("accounts"), F.coalesce("orders", zero).alias("orders"),
                      F.col("amount").cast("double").alias("amount"))
