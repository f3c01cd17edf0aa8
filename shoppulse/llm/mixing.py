"""Mixing sources to target weights with Sainte-Laguë apportionment.

Every source gets a target number of words by weight. The mix is made of equal blocks of
words; the blocks go to the sources with the highest quotients (target over 1, 3, 5, ...),
and a source's blocks go to its shards the same way, so quotas are whole numbers that add
up. Each shard lays its documents end to end in a seeded order and takes its quota as whole
passes over all documents plus one seeded run of blocks. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.session import job_dir

#: Words of a block; smaller if the smallest target would hold under a hundred blocks.
BLOCK_WORDS = 256
#: A source is read in shards of about this many words.
SHARD_WORDS = 1_000_000
#: The mix takes no document more often than this.
MAX_PASSES = 3


def word_count(text: Column) -> Column:
    """Runs of characters other than space, tab, line feed, VT, FF and CR; null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def sainte_lague(parties: DataFrame, house: list[str], party: list[str], votes: str, seats: str) -> DataFrame:
    """Add ``quota``: each party's seats, given to the highest of votes / (2 k + 1).

    ``seats`` holds the number of seats of the whole house on each of its rows. Only the
    quotients that can decide are listed: a party's seats differ from its proportional
    share by less than its share of half the number of parties, plus one. Ties go to the
    party that comes first. A house without votes gives no seats.
    """
    whole = Window.partitionBy(*house)
    listed = (parties.withColumn("_all", F.sum(votes).over(whole)).withColumn("_n", F.count(F.lit(1)).over(whole))
              .withColumn("_share", F.when(F.col("_all") > 0, F.col(votes) / F.col("_all")).otherwise(0.0))
              .withColumn("_fair", F.col("_share") * F.col(seats))
              .withColumn("_slack", F.col("_share") * F.col("_n") / 2 + 2)
              .withColumn("_sure", F.greatest(F.lit(0), F.floor(F.col("_fair") - F.col("_slack"))).cast("long"))
              .withColumn("_given", F.sum("_sure").over(whole)))
    open_seats = F.sequence("_sure", F.ceil(F.col("_fair") + F.col("_slack")).cast("long"))
    quotients = listed.where(F.col("_share") > 0).select(
        *house, *party, seats, "_given", F.explode(open_seats).alias("_k"), (F.col(votes)).alias("_votes"))
    ranked = quotients.withColumn("_rank", F.row_number().over(whole.orderBy(
        (F.col("_votes") / (2 * F.col("_k") + 1)).desc(), *[F.col(p).asc_nulls_last() for p in party])))
    won = (ranked.where(F.col("_rank") <= F.col(seats) - F.col("_given"))
           .groupBy(*house, *party).agg(F.count("_k").alias("_won")))
    keys = [*house, *party]
    return (_null_safe_join(listed, won, keys, "left")
            .withColumn("quota", F.col("_sure") + F.coalesce("_won", F.lit(0)))
            .select(*parties.columns, "quota"))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on keys where null equals null; the right side's other columns are added."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    on = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(renamed, on, how).drop(*[f"_r_{k}" for k in keys])


def source_targets(sizes: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Add weight and target to sources (source, source_size).

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, ... and share the words of
    all sources by weight. No target exceeds ``max_passes`` times its source's size; what is
    over goes to the others by weight, until none is above.
    """
    everything = Window.partitionBy()
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    rows = (sizes.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
            .withColumn("_cap", F.col("source_size") * max_passes))
    # Sources fill up in the order of cap per weight. Each sees the level that the words left
    # over by those before it would reach; the first that stays under its cap sets the level.
    filling = everything.orderBy(F.col("_cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0)))
             / F.sum("weight").over(after))
    return (rows.withColumn("_level", level)
            .withColumn("_level", F.when(F.col("_level") * F.col("weight") <= F.col("_cap"), F.col("_level")))
            .withColumn("_level", F.coalesce(F.first("_level", ignorenulls=True).over(
                filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)), F.lit(0.0)))
            .withColumn("target", F.least(F.col("_cap").cast("double"), F.col("_level") * F.col("weight")))
            .select(*sizes.columns, "weight", "target"))


def mix_sources(documents: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                seed: int = 0, max_passes: int = MAX_PASSES) -> DataFrame:
    """key, size, source_size, target and taken of every document.

    ``size`` is the document's words and ``taken`` those that the mix takes from it, repeats
    counted, never over ``max_passes`` times its size. The same table and seed give the same
    mix. Documents without words take no part and get 0; repeated rows count each.
    """
    spark = documents.sparkSession
    folder = job_dir(spark, "mixing")
    documents.select(F.col(key).alias("id"), F.col(source).alias("source"),
                     word_count(F.col(text)).alias("size")).write.parquet(f"{folder}/sizes")
    rows = spark.read.parquet(f"{folder}/sizes")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), max_passes)
    everything = Window.partitionBy()
    smallest = F.min(F.when(F.col("target") > 0, F.col("target"))).over(everything)
    block = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.floor(F.coalesce(smallest, F.lit(0)) / 100)))
    targets = (targets.withColumn("block", block.cast("long"))
               .withColumn("blocks", F.round(F.sum("target").over(everything) / F.col("block")).cast("long")))
    targets = (sainte_lague(targets, [], ["source"], "target", "blocks")
               .withColumn("shards", F.ceil(F.col("source_size") / SHARD_WORDS).cast("long"))
               .select("source", "source_size", "target", "block", F.col("quota").alias("source_quota"), "shards"))
    targets.write.parquet(f"{folder}/targets")
    targets = spark.read.parquet(f"{folder}/targets")

    dealt = _null_safe_join(rows, targets, ["source"]).withColumn(
        "shard", F.pmod(F.xxhash64("id", F.lit(seed), F.lit("shard")), F.greatest("shards", F.lit(1))))
    shards = (dealt.groupBy("source", "shard", "source_quota", "block").agg(F.sum("size").alias("shard_size")))
    shards = (sainte_lague(shards, ["source"], ["shard"], "shard_size", "source_quota")
              .withColumn("wanted", F.least(F.col("quota") * F.col("block"), F.col("shard_size") * max_passes))
              .select("source", "shard", "shard_size", "wanted"))
    placed = _null_safe_join(dealt, shards, ["source", "shard"])
    line = Window.partitionBy("source", "shard").orderBy(F.xxhash64("id", F.lit(seed)), "id", "size")
    length = F.greatest("shard_size", F.lit(1))
    passes, rest = F.floor(F.col("wanted") / length), F.col("wanted") % length
    start = F.pmod(F.xxhash64("source", "shard", F.lit(seed)), length)
    begin = F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")

    def overlap(first: Column) -> Column:
        """Words of the document in the run of blocks that starts at ``first``."""
        return F.greatest(F.lit(0), F.least(F.col("begin") + F.col("size"), first + F.col("rest"))
                          - F.greatest(F.col("begin"), first))

    return (placed.withColumns({"begin": begin, "passes": passes, "rest": rest, "start": start})
            .withColumn("taken", (F.col("passes") * F.col("size") + overlap(F.col("start"))
                                  + overlap(F.col("start") - length)).cast("long"))
            .select(F.col("id").alias(key), "size", "source_size", "target", "taken"))


def take_mix(documents: DataFrame, mix: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents of the mix: each as often as the mix passes over most of it, without words never."""
    passes = mix.groupBy(key).agg(F.round(F.try_divide(F.sum("taken"), F.sum("size"))).cast("int").alias("_passes"))
    taken = documents.join(passes.where(F.col("_passes") > 0), key)
    return (taken.withColumn("_pass", F.explode(F.sequence(F.lit(1), F.col("_passes"))))
            .select(documents.columns))
