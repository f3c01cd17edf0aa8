"""Daily log archive: one JSON line per log, split into log_date=yyyy-MM-dd folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_archive(stamped: DataFrame, path: str) -> None:
    """Replace the archive at path with the lines of stamped (log_date, value).

    Rows are gathered by day so each day's folder gets few files, and Spark splits days that
    are too large for one task. Rewriting the same input leaves the same lines.
    """
    (stamped.select("log_date", F.col("value").alias("line"))
     .hint("rebalance", "log_date")
     .write.mode("overwrite").partitionBy("log_date").text(path))


def append_batch(stamped: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's lines under batch=N inside each day's folder.

    A replayed batch overwrites its own files, so a rerun never duplicates lines.
    """
    (stamped.select("log_date", F.lit(int(batch_id)).alias("batch"),
                    F.col("value").alias("line"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("log_date", "batch").text(path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """log_date, line for every archived line."""
    df = spark.read.option("basePath", path).text(path)
    return df.select(F.col("log_date").cast("string").alias("log_date"),
                     F.col("value").alias("line"))
