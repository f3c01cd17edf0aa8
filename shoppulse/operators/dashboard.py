"""Dashboard requests: daily totals and hourly revenue against the day before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.functions.times import previous_day, valid_day
from shoppulse.operators import revenue

# Headline metrics in display order: position, id, display name.
METRICS = [(1, "dau", "新增日活"), (2, "new_mid", "新增设备"), (3, "order_amount", "新增交易额")]
ORDER_AMOUNT_METRIC = "order_amount"


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Repeated requests repeat the whole row; keep one."""
    return requests.dropDuplicates(["request_id"])


def valid_requests(requests: DataFrame) -> DataFrame:
    return distinct_requests(requests).where(valid_day(F.col("req_date")))


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Requests whose req_date is not a real yyyy-MM-dd date: request_id, req_date, reason."""
    r = distinct_requests(requests).where(~valid_day(F.col("req_date")))
    return r.select("request_id", "req_date", F.lit("bad_date").alias("reason"))


def previous_days(requests: DataFrame) -> DataFrame:
    r = valid_requests(requests)
    return r.select("request_id", "req_date",
                    previous_day(F.col("req_date")).alias("previous_date"))


def totals(requests: DataFrame, devices: DataFrame, orders: DataFrame) -> DataFrame:
    """Three rows per valid request: position, id, name, value.

    devices is the per-day table (log_date, dau, new_mid); the requests are few, so
    metrics are left joins from them.
    """
    req = valid_requests(requests).select("request_id", F.col("req_date").alias("day"))
    amounts = (orders.groupBy(F.col("create_date").alias("day"))
               .agg(F.sum("amount").cast("double").alias("order_amount")))
    joined = (req.join(devices.withColumnRenamed("log_date", "day"), "day", "left")
              .join(amounts, "day", "left"))
    metrics = F.array(*[
        F.struct(F.lit(pos).cast("int").alias("position"), F.lit(mid).alias("id"),
                 F.lit(name).alias("name"), value.cast("double").alias("value"))
        for (pos, mid, name), value in zip(METRICS, [
            F.coalesce(F.col("dau"), F.lit(0)), F.coalesce(F.col("new_mid"), F.lit(0)),
            F.col("order_amount")])])
    return (joined.select("request_id", F.explode(metrics).alias("m"))
            .select("request_id", "m.position", "m.id", "m.name", "m.value"))


def hour_compare(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Per valid request: today and yesterday maps of hour to amount, never mixed.

    Only metric id exactly "order_amount" gets maps; a day without orders gives an
    empty map; any other metric id gives two nulls.
    """
    req = valid_requests(requests).select(
        "request_id", "metric_id", F.col("req_date").alias("day"),
        previous_day(F.col("req_date")).alias("prev_day"))
    maps = revenue.hour_maps(orders)
    today = maps.select(F.col("create_date").alias("day"), F.col("amounts").alias("t"))
    yday = maps.select(F.col("create_date").alias("prev_day"), F.col("amounts").alias("y"))
    j = req.join(today, "day", "left").join(yday, "prev_day", "left")
    is_amount = F.coalesce(F.col("metric_id") == ORDER_AMOUNT_METRIC, F.lit(False))
    empty = F.create_map().cast("map<string,double>")
    return j.select("request_id",
                    F.when(is_amount, F.coalesce(F.col("t"), empty)).alias("today"),
                    F.when(is_amount, F.coalesce(F.col("y"), empty)).alias("yesterday"))
