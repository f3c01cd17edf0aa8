"""Keyed tables on plain Parquet, written one micro-batch folder at a time.

Each micro-batch writes ``<path>/batch_id=N`` with overwrite, so a replayed batch
replaces its own files and never duplicates rows. Readers resolve the current
row per key by an ordering (largest or smallest wins), which makes the result
independent of batch order; a compaction is an ordinary job that rewrites the
resolved table. Inside batch N, ``below`` hides folders N and later, so a replay
sees exactly the state it saw the first time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int,
                partition_by: list[str] | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{path.rstrip('/')}/{BATCH}={int(batch_id)}")


def read_folders(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows under path with its partition folders' keys (dates, topics) as text; None without files."""
    conf = "spark.sql.sources.partitionColumnTypeInference.enabled"
    before = spark.conf.get(conf)
    spark.conf.set(conf, "false")
    try:
        return spark.read.option("basePath", path).parquet(path)
    except AnalysisException:
        return None
    finally:
        spark.conf.set(conf, before)


def read_all(spark: SparkSession, path: str, below: int | None = None) -> DataFrame | None:
    """Every stored row with its batch_id; None when nothing was written yet."""
    df = read_folders(spark, path)
    if df is None or BATCH not in df.columns:
        return None
    df = df.withColumn(BATCH, F.col(BATCH).cast("int"))
    if below is not None:
        df = df.where(F.col(BATCH) < F.lit(int(below)))
    return df


def resolve(df: DataFrame, keys: list[str], order: list[str], largest: bool = True) -> DataFrame:
    """One row per key: the row with the largest (or smallest) ``order`` values."""
    rest = [c for c in df.columns if c not in keys and c not in order and c != BATCH]
    pick = F.max if largest else F.min
    if not order and not rest:
        return df.select(*keys).distinct()
    best = df.groupBy(*keys).agg(pick(F.struct(*order, *rest)).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in order + rest])


def latest(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key from the latest batch that wrote it."""
    return resolve(df, keys, [BATCH], largest=True).drop(BATCH)
