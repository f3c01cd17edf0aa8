"""Message topics between the jobs that publish and those that load, with every message accounted for.

A message is a JSON text with the position of its source row (``source``), which a broker keeps
as a header. A message sent or read twice has the same source, so loads stay free of repeats.
Topics are Kafka topics or, without a broker, folders that hold the same messages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoppulse.functions import json_body as jb
from shoppulse.operators import changes as C
from shoppulse.operators import logs as L
from shoppulse.operators import orders as O
from shoppulse.sinks import keyed
from shoppulse.streaming.jobs import start_batches

ORDER_TOPIC, USER_TOPIC = "order", "user"
TOPICS = [jb.STARTUP_TOPIC, jb.EVENT_TOPIC, ORDER_TOPIC, USER_TOPIC]
REASON_NO_ID = "no_id"

_MESSAGES = "value string, source string, batch_id int, topic string"


def log_messages(raw: DataFrame) -> DataFrame:
    """Stamped logs as messages: topic, value, source."""
    return L.one_per_seq(L.stamped(raw)).select("topic", "value", F.col("seq").cast("string").alias("source"))


def change_messages(entries: DataFrame) -> DataFrame:
    """Inserted orders and accounts as messages: topic, value, source."""
    return C.routed_json(entries).select("topic", "value", F.concat_ws("-", "seq", "row_index").alias("source"))


def send_to_broker(messages: DataFrame, servers: str) -> None:
    """Publish messages to their Kafka topics, without a key (needs Spark's Kafka connector)."""
    header = F.array(F.struct(F.lit("source").alias("key"), F.col("source").cast("binary").alias("value")))
    (messages.select("topic", "value", header.alias("headers")).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("includeHeaders", "true").save())


def publish_stream(source: DataFrame, messages, root: str, checkpoint: str, trigger: str | None = "1 second",
                   servers: str | None = None) -> StreamingQuery:
    """Publish what ``messages`` (log_messages or change_messages) makes of every micro-batch.

    It goes to the topic folders under root, or to the broker at ``servers``.
    """

    def batch(df: DataFrame, batch_id: int) -> None:
        if servers:
            send_to_broker(messages(df), servers)
        else:
            keyed.write_batch(messages(df), root, batch_id, ["topic"])

    return start_batches(source, batch, checkpoint, trigger)


def read_topic(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """A topic's messages from its start, as a stream: value, source."""
    messages = spark.readStream.schema(_MESSAGES).parquet(root)
    return messages.where(F.col("topic") == topic).select("value", "source")


def read_broker_topic(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """The same from a broker. Messages of other senders have no source header; their offset stands in."""
    records = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
               .option("startingOffsets", "earliest").option("includeHeaders", "true").load())
    sent = F.filter("headers", lambda h: h["key"] == "source")
    return records.select(F.col("value").cast("string").alias("value"), F.coalesce(
        F.get(sent, F.lit(0))["value"].cast("string"), F.concat_ws("@", "partition", "offset")).alias("source"))


def checked(messages: DataFrame, topic: str) -> DataFrame:
    """source and the topic's fields of every message, with the reason where it cannot be loaded."""
    if topic in (jb.STARTUP_TOPIC, jb.EVENT_TOPIC):
        names = L.LAUNCH_FIELDS if topic == jb.STARTUP_TOPIC else L.EVENT_FIELDS
        # A generator reads each text once, not once for every field.
        read = messages.select("source", "value", F.explode_outer(jb.body_fields(F.col("value"), [*names, "ts"])).alias("f"))
        reason = F.when(F.col("f").isNull(), jb.REASON_NOT_OBJECT).when(F.col("f.mid").isNull(), jb.REASON_NO_MID)
        return read.select("source", "value", *[F.col(f"f.{n}").alias(n) for n in names],
                           F.col("f.ts").try_cast("long").alias("ts"), reason.alias("reason"))
    fields = messages.select("source", "value", F.from_json("value", "map<string, string>").alias("fields"))
    if topic == USER_TOPIC:
        return fields.withColumn("id", C.field("fields", "id")).withColumn(
            "reason", F.when(F.col("id").isNull(), REASON_NO_ID))
    return O.checked(fields.select("source", "value", *[C.field("fields", n).alias(n) for n in O.ORDER_FIELDS]))


def load_stream(messages: DataFrame, topic: str, out_dir: str, checkpoint: str,
                trigger: str | None = "1 second") -> StreamingQuery:
    """Load a topic into out_dir/loaded/<topic>; messages it cannot load go to out_dir/quarantine/<topic>.

    Quarantined messages keep their text and the reason.
    """
    loaded, quarantine = f"{out_dir}/loaded/{topic}", f"{out_dir}/quarantine/{topic}"

    def batch(df: DataFrame, batch_id: int) -> None:
        # Only quarantined messages keep their text, so copies are told apart without moving the texts of the others.
        text = F.when(F.col("reason").isNotNull(), F.col("value"))
        rows = checked(df, topic).withColumn("value", text).dropDuplicates(["source"]).persist()
        keyed.write_batch(rows.where(F.col("reason").isNull()).drop("reason", "value"), loaded, batch_id)
        keyed.write_batch(rows.where(F.col("reason").isNotNull()).select("source", "value", "reason"), quarantine, batch_id)
        rows.unpersist()

    return start_batches(messages, batch, checkpoint, trigger)


def delivery(spark: SparkSession, roots: list[str], out_dir: str) -> DataFrame:
    """topic, published, accepted, rejected: every message once, however often it was sent or read."""

    def sources(path: str, topic: str, kind: str) -> DataFrame | None:
        rows = keyed.read_all(spark, path)
        if rows is None:
            return None
        rows = rows.where(F.col("topic") == topic) if "topic" in rows.columns else rows
        return rows.select(F.lit(topic).alias("topic"), F.lit(kind).alias("kind"), "source")

    places = [(root, t, "published") for root in roots for t in TOPICS]
    places += [(f"{out_dir}/{folder}/{t}", t, kind) for t in TOPICS for folder, kind in (("loaded", "accepted"), ("quarantine", "rejected"))]
    found = [rows for place in places if (rows := sources(*place)) is not None]
    topics = spark.createDataFrame([(t,) for t in TOPICS], "topic string")
    if not found:
        return topics.select("topic", *[F.lit(0).cast("long").alias(k) for k in ("published", "accepted", "rejected")])
    counts = reduce(DataFrame.unionByName, found).distinct().groupBy("topic").agg(
        *[F.count(F.when(F.col("kind") == k, 1)).alias(k) for k in ("published", "accepted", "rejected")])
    return topics.join(F.broadcast(counts), "topic", "left").na.fill(0)
