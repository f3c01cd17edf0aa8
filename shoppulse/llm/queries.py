"""Each training-data operator applied to its whole table, as (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm import contamination, language, merkle, mixing, near_duplicates, nearest, page_text, prefix_trie
from shoppulse.llm import repeated_passages, sharding, token_counts, toxicity, warc
from shoppulse.session import job_dir
from shoppulse.sources.tables import read_table

SHARDS = 40
SEARCH_SCALE = 256
SEARCH_RESULTS = 5
QUERY_STEP = 50
OPENER_STEP = 20
LONGEST_OPENING = 3


def _fold(folds: int) -> Column:
    """The fold of a document, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    model = language.fit_language_model(documents.where(_fold(4) != 2))
    return (language.identify_languages(documents.select("doc_id", "text"), model)
            .select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with repeated payloads stored once, and read the archives back."""
    folder = job_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page, without the site's template."""
    return page_text.extract_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding among all others."""
    vectors = read_table(spark, data_dir, "embeddings").where(nearest.usable(F.col("embedding"))).select(
        "vec_id", nearest.quantised(F.col("embedding"), SEARCH_SCALE).alias("embedding"))
    return nearest.top_k(vectors, F.col("vec_id") % QUERY_STEP == 0, SEARCH_RESULTS)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a copied or edited benchmark item, with the passage and its score."""
    return contamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from every document."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity_model(documents, labels.where(_fold(5) != 0))
    return (toxicity.score_toxicity(documents.select("doc_id", "text"), model)
            .select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document, in shards of near equal bytes."""
    folder = job_dir(spark, "sharding")
    text = F.coalesce("text", F.lit(""))
    (read_table(spark, data_dir, "documents")
     .select("doc_id", sharding.byte_size(F.col("text")).alias("size"),
             F.crc32(text.cast("binary")).alias("text_crc32"),
             sharding.order_key(F.col("text"), F.col("doc_id")).alias("sort_key")).write.parquet(folder))
    keys = spark.read.parquet(folder)
    return sharding.assign_shards(keys, keys, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the byte-level BPE vocabulary in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return (token_counts.count_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text"), path)
            .select("doc_id", "n_bytes", "n_tokens", "over_limit"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proof of every document, checked against a copy in which half of them lost their line feeds."""
    documents = read_table(spark, data_dir, "documents")

    def leaf(text: Column) -> Column:
        return merkle.row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text])

    changed = F.when(_fold(2) == 0, leaf(F.translate("text", "\n", ""))).otherwise(leaf(F.col("text")))
    proofs = merkle.manifest(documents.select("doc_id", "source", leaf(F.col("text")).alias("leaf"), changed.alias("found")))
    return (proofs.withColumns({"proof_sha256": merkle.siblings_digest(F.col("path")),
                                "folded_root": merkle.folded_root(F.col("found"), F.col("path"))})
            .select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trie of all conversations, each opened by up to three turns of the first of its twenty."""
    conv_id = F.col("conv_id")
    return prefix_trie.prefix_trie(read_table(spark, data_dir, "conversations"), opener=conv_id - conv_id % OPENER_STEP,
                                   length=F.crc32(conv_id.cast("string").cast("binary")) % (LONGEST_OPENING + 1),
                                   longest=LONGEST_OPENING)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 35-word passages that also begin elsewhere in the corpus."""
    return (repeated_passages.remove_repeats(read_table(spark, data_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")))
