"""Items that devices act on in the same session."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.operators.devices import session_slot, with_session

#: Sessions with more items than this are long: their items are never paired one by one.
LONG_SESSION = 200


def session_items(logs: DataFrame) -> DataFrame:
    """session, itemid: the distinct items of every session that holds one.

    logs: received_at, topic, mid, itemid of all device logs (itemid null for launches);
    replayed copies do no harm. The logs are parsed once: what sessions need of them is
    stored per device, slot and item.
    """
    marks = (logs.groupBy("mid", session_slot().alias("slot"), "itemid")
             .agg(F.min("received_at").alias("start"), F.max("received_at").alias("end")).checkpoint())
    slots = with_session(marks.groupBy("mid", "slot").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    return (marks.where(F.col("itemid").isNotNull()).join(slots.select("mid", "slot", "session"), ["mid", "slot"])
            .select(F.struct("mid", "session").alias("session"), "itemid").distinct())


def _best(rows: DataFrame, by: str, count: str, item: str, k: int) -> DataFrame:
    """The k rows per ``by`` with the highest count, ties to the smaller item, with their rank."""
    order = Window.partitionBy(by).orderBy(F.col(count).desc(), F.col(item))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def related_items(baskets: DataFrame, k: int = 10, long_session: int = LONG_SESSION) -> DataFrame:
    """itemid, rank, related_itemid, sessions: the k items that share most sessions with each item.

    baskets: distinct (session, itemid). Pairs of short sessions are counted one by one. Long
    sessions would square their items, so items found in the same long sessions form a class, and
    long sessions are counted per pair of classes. Of partners that share long sessions only, an
    item needs just the first k + 1 of its class's ranking: any further one ranks behind them.
    Results are exact and don't depend on ``long_session``.
    """
    baskets = baskets.checkpoint()
    sizes = baskets.groupBy("session").agg(F.count("*").alias("items")).where(F.col("items") > 1)
    sized = baskets.join(sizes, "session")
    short = sized.where(F.col("items") <= long_session).select("session", "itemid")
    pairs = (short.join(short.select("session", F.col("itemid").alias("other")), "session").where(F.col("itemid") != F.col("other"))
             .groupBy("itemid", "other").agg(F.count("*").alias("short")))

    long = sized.where(F.col("items") > long_session).select("session", "itemid")
    # Two 64-bit hashes over the set of sessions name a class; equal names of other sets don't occur in practice.
    classes = long.groupBy("itemid").agg(F.struct(
        F.bit_xor(F.xxhash64("session")), F.bit_xor(F.xxhash64("session", F.lit(1))), F.count("*")).alias("class")).checkpoint()
    first = classes.groupBy("class").agg(F.min("itemid").alias("itemid"))
    held = long.join(first, "itemid").select("session", "class")
    shared = (held.join(held.select("session", F.col("class").alias("other_class")), "session")
              .groupBy("class", "other_class").agg(F.count("*").alias("long")).checkpoint())
    leaders = _best(classes.withColumn("same", F.lit(0)), "class", "same", "itemid", k + 1)
    ranking = _best(shared.join(leaders.select(F.col("class").alias("other_class"), F.col("itemid").alias("other")), "other_class"),
                    "class", "long", "other", k + 1)
    candidates = (classes.join(ranking.select("class", "other"), "class").where(F.col("itemid") != F.col("other"))
                  .select("itemid", "other", F.lit(0).cast("long").alias("short")))

    both = pairs.unionByName(candidates).groupBy("itemid", "other").agg(F.sum("short").alias("short"))
    counted = (both.join(classes, "itemid", "left")
               .join(classes.select(F.col("itemid").alias("other"), F.col("class").alias("other_class")), "other", "left")
               .join(shared, ["class", "other_class"], "left")
               .select("itemid", "other", (F.col("short") + F.coalesce("long", F.lit(0))).alias("sessions")))
    return _best(counted, "itemid", "sessions", "other", k).select(
        "itemid", "rank", F.col("other").alias("related_itemid"), "sessions")
