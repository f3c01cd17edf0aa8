"""Stream sources. Offline, the raw feeds land as Parquet files in a folder; with a
Kafka connector on the classpath the same jobs read topics instead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

APP_LOG_SCHEMA = "seq BIGINT, received_at TIMESTAMP, value STRING"
CHANGE_SCHEMA = ("seq BIGINT, database_name STRING, table_name STRING, entry_type STRING, "
                 "event_type STRING, executed_at TIMESTAMP, rows ARRAY<STRUCT<before: "
                 "ARRAY<STRUCT<name: STRING, value: STRING>>, after: ARRAY<STRUCT<name: STRING, "
                 "value: STRING>>>>")


def landed_files(spark: SparkSession, folder: str, schema: str,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in folder, oldest first."""
    r = spark.readStream.schema(schema)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.parquet(folder)


def app_log_files(spark: SparkSession, folder: str, files_per_trigger: int | None = None):
    return landed_files(spark, folder, APP_LOG_SCHEMA, files_per_trigger)


def change_files(spark: SparkSession, folder: str, files_per_trigger: int | None = None):
    return landed_files(spark, folder, CHANGE_SCHEMA, files_per_trigger)


def stored_table(path: str) -> str:
    """A table's path as a pattern, which streams also take where the table is a single file."""
    return f"{path[:-1]}[{path[-1]}]"


def kafka_records(spark: SparkSession, servers: str, topic: str, starting: str = "latest") -> DataFrame:
    """The records of one topic (needs Spark's Kafka connector on the classpath)."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", starting).load())


def logs_from_records(records: DataFrame) -> DataFrame:
    """Kafka records as app logs: seq, received_at, value.

    seq joins partition and offset, so it names a record for good and orders a partition's
    records; received_at is the record's own time.
    """
    place = F.shiftleft(F.col("partition").cast("long"), 48) + F.col("offset")
    return records.select(place.alias("seq"), F.col("timestamp").alias("received_at"),
                          F.col("value").cast("string").alias("value"))


def publish(routed: DataFrame, servers: str) -> None:
    """Send rows (topic, value) to their Kafka topics; for use on each micro-batch."""
    (routed.select("topic", F.col("value").cast("string").alias("value")).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).save())
