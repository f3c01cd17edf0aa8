"""From raw documents to training shards: five stages, each stored before the next reads it.

``run`` takes the documents table through all stages. Each stage is a function of the
session, the documents that the stage before kept and the folder of the other tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm import contamination, language, mixing, near_duplicates, sharding
from shoppulse.session import job_dir
from shoppulse.sources.tables import read_table

#: Documents in which no known language holds this share of the letters are rejected.
LEAST_LANGUAGE_SHARE = 0.25
SHARDS = 40


def _whole() -> Column:
    """A document's own columns, packed while an operator adds others, which may have the same names."""
    return F.struct("*").alias("document")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents without letters and those in no known language."""
    found = language.identify_languages(docs.select(_whole(), "text"), language.fit_language_model(docs))
    return (found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SHARE))
            .select("document.*"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return near_duplicates.keep_one_per_group(docs, near_duplicates.near_duplicate_groups(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a copied or edited benchmark item."""
    return contamination.drop_contaminated(
        docs, contamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source in its target share; a document may be taken up to three times."""
    return mixing.take_mix(docs, mixing.mix_sources(docs))


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard and the place in it to every document; columns of these names are replaced."""
    keyed = docs.drop("shard", "slot").select(
        _whole(), sharding.byte_size(F.col("text")).alias("size"), sharding.order_key(F.col("text"), F.col("doc_id")).alias("sort_key"))
    folder = job_dir(spark, "sharding")
    keyed.select("size", "sort_key").write.parquet(folder)
    return sharding.assign_shards(keyed, spark.read.parquet(folder), SHARDS).select("document.*", "shard", "slot")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_by_weight),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; every stage's result stays in the job's folder."""
    folder = job_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
