"""Buyers: the launches that bring them in, and how far they get on a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions.json_body import EVENT_TOPIC, STARTUP_TOPIC
from shoppulse.functions.times import utc_day

LAUNCH = ["launch_seq", "ch", "area", "os", "vs"]


def launch_credit(orders: DataFrame, launches: DataFrame) -> DataFrame:
    """Credit each order to its buyer's latest launch that is not after it.

    orders: id, user_id, create_date, total_amount, placed_at. launches: seq, received_at, uid, ch,
    area, os, vs; replayed copies do no harm. Orders without such a launch get nulls. Launches and
    orders are lined up per account and day; the last launch of earlier days comes from one row a
    day, so an account with very many launches never lines up in one task.
    """
    came = launches.where(F.col("uid").isNotNull()).select(
        "uid", utc_day(F.col("received_at")).alias("day"), F.col("received_at").alias("at"),
        F.struct(F.col("received_at").alias("at"), F.col("seq").alias("launch_seq"), *LAUNCH[1:]).alias("launch")).checkpoint()
    bought = orders.select(F.col("user_id").alias("uid"), utc_day(F.col("placed_at")).alias("day"), F.col("placed_at").alias("at"),
                           F.struct("id", "create_date", "total_amount").alias("order"))
    known = bought.where(F.col("uid").isNotNull())
    so_far = Window.partitionBy("uid", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = (came.unionByName(known, allowMissingColumns=True).withColumn("launch", F.max("launch").over(so_far))
                .where(F.col("order").isNotNull()))
    days = (came.select("uid", "day", "launch").unionByName(known.select("uid", "day"), allowMissingColumns=True)
            .groupBy("uid", "day").agg(F.max("launch").alias("launch")))
    before = Window.partitionBy("uid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.select("uid", "day", F.max("launch").over(before).alias("earlier"))
    credited = (same_day.join(earlier, ["uid", "day"]).select("order", F.coalesce("launch", "earlier").alias("launch"))
                .unionByName(bought.where(F.col("uid").isNull()).select("order"), allowMissingColumns=True))
    return credited.select("order.*", *[F.col(f"launch.{c}").alias(c) for c in LAUNCH])


def daily_funnel(logs: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """log_date and how many accounts launched, clicked, carted, ordered and paid, in this order, on that day.

    logs: received_at, topic, uid, evid; orders: id, user_id, placed_at; payments: order_id, paid_at.
    An account reaches a step at its first time that day which is not before it reached the step
    before. Only the payment of an order that counts for the order step counts. Replayed copies do no harm.
    """
    step = (F.when(F.col("topic") == STARTUP_TOPIC, F.lit("launched"))
            .when((F.col("topic") == EVENT_TOPIC) & (F.col("evid") == "clickItem"), F.lit("clicked"))
            .when((F.col("topic") == EVENT_TOPIC) & (F.col("evid") == "addCart"), F.lit("carted")))
    acts = logs.select("uid", utc_day(F.col("received_at")).alias("log_date"), F.col("received_at").alias("at"), step.alias("step"))
    acts = acts.where(F.col("uid").isNotNull() & F.col("step").isNotNull()).checkpoint()
    key = ["uid", "log_date"]
    launched = acts.where(F.col("step") == "launched").groupBy(*key).agg(F.min("at").alias("since"))

    def next_step(reached: DataFrame, done: DataFrame) -> DataFrame:
        return done.join(reached, key).where(F.col("at") >= F.col("since")).groupBy(*key).agg(F.min("at").alias("since"))

    clicked = next_step(launched, acts.where(F.col("step") == "clicked"))
    carted = next_step(clicked, acts.where(F.col("step") == "carted"))
    bought = orders.select(F.col("user_id").alias("uid"), utc_day(F.col("placed_at")).alias("log_date"), "id", "placed_at")
    settled = payments.groupBy(F.col("order_id").alias("id"), utc_day(F.col("paid_at")).alias("log_date")).agg(
        F.max("paid_at").alias("paid_at"))
    finished = (bought.join(carted, key).where(F.col("placed_at") >= F.col("since")).join(settled, ["id", "log_date"], "left")
                .groupBy(*key).agg(F.max(F.coalesce(F.col("paid_at") >= F.col("placed_at"), F.lit(False))).alias("paid")))
    steps = [launched.select("log_date", F.lit("launched").alias("step")), clicked.select("log_date", F.lit("clicked")),
             carted.select("log_date", F.lit("carted")), finished.select("log_date", F.lit("ordered")),
             finished.where("paid").select("log_date", F.lit("paid"))]
    rows = steps[0]
    for more in steps[1:]:
        rows = rows.union(more)
    names = ["launched", "clicked", "carted", "ordered", "paid"]
    return rows.groupBy("log_date").agg(*[F.count(F.when(F.col("step") == n, 1)).alias(n) for n in names])
