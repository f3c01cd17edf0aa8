"""Upkeep of the tables that the live jobs serve."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.operators import activity as A
from shoppulse.session import job_dir, use_utc
from shoppulse.sinks import live_tables, serving
from shoppulse.sources import tables as T
from shoppulse.streaming import jobs, sources


def feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stored logs and shop changes, read as streams."""
    use_utc(spark)
    return (sources.app_log_files(spark, sources.stored_table(T.table_path(data_dir, T.APP_LOGS))),
            sources.change_files(spark, sources.stored_table(T.table_path(data_dir, T.DB_CHANGES))))


def load_serving_tables(spark: SparkSession, data_dir: str, out: str) -> None:
    """Run the live jobs over all logs and shop changes; tables and checkpoints go to out."""
    logs, changes = feeds(spark, data_dir)
    for query in (jobs.dau_stream(logs, T.dau_seen(spark, data_dir), out, f"{out}/progress/dau", "available_now"),
                  jobs.order_ingest_stream(changes, out, f"{out}/progress/orders", "available_now")):
        query.awaitTermination()


def compact_serving_tables(spark: SparkSession, seen: DataFrame, out: str, live: bool = True) -> DataFrame:
    """Compact the tables in out: table_name, day and row_count of each day that holds rows.

    The seen sets take in those of earlier runs. See ``serving.compact`` for ``live``.
    """
    earlier = seen.select("set_key", "mid", A.set_date(F.col("set_key")).alias("log_date"))
    tables = {"daily_active": serving.compact(spark, live_tables.daily_active(out), live=live),
              "seen_sets": serving.compact(spark, live_tables.seen_sets(out), earlier, live=live),
              "orders": serving.compact(spark, live_tables.orders(out), live=live)}
    counts = [rows.groupBy(F.col("create_date" if name == "orders" else "log_date").alias("day"))
              .agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "day", "row_count")
              for name, rows in tables.items() if rows is not None]
    return reduce(DataFrame.unionByName, counts)


def serving_tables_compaction(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Leave the live jobs' tables with one row per key in few files, and count their rows per day.

    The tables stay in out; without it they are built anew in the job's own folder.
    """
    folder = out or job_dir(spark, "serving")
    load_serving_tables(spark, data_dir, folder)
    return compact_serving_tables(spark, T.dau_seen(spark, data_dir), folder, live=False)
