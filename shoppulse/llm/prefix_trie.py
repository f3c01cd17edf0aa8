"""Prefix tries of conversations, with totals of every subtree.

Turns are fingerprinted and each conversation's prefixes get a running fingerprint, so that
equal prefixes meet in one group-by. Subtree totals come from tree contraction: rounds of
joins rake leaves into their parents and splice nodes with one child out of their chains,
which takes logarithmically many rounds at any depth; then the spliced nodes are put back in
reverse order with their totals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.llm.ordering import number_rows, running
from shoppulse.session import job_dir, ship_package

#: Distinct words are runs of anything but these.
WORD = r"[^\x20\x09-\x0D]+"
NO_MEMBERS = hashlib.sha256(b"").hexdigest()


def hashed_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, a, b, words: a turn's role and text (null: empty) as two hashes, and its words.

    Rows without a conversation are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), text, role).alias("b"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))


def share_openings(numbered: DataFrame, opener: Column, length: Column, longest: int) -> tuple[DataFrame, DataFrame]:
    """Give each conversation the first turns of another: its turns (conv_id, depth, a, b, words) and lengths.

    ``numbered`` has turns with their ``place`` from 0 and their conversation's ``size``.
    ``opener`` and ``length`` tell, from conv_id, whose first turns replace as many of its own;
    no more than ``longest``. Missing turns are replaced by none.
    """
    sizes = numbered.where(F.col("place") == 0).select("conv_id", "size")
    openings = sizes.select("conv_id", "size", opener.alias("opener"), length.cast("long").alias("cut")).join(
        sizes.select(F.col("conv_id").alias("opener"), F.col("size").alias("_has")), "opener", "left")
    openings = openings.withColumn("given", F.least("cut", F.coalesce("_has", F.lit(0))))
    first = numbered.where(F.col("place") < longest).select(F.col("conv_id").alias("opener"), "place", "a", "b", "words")
    given = (openings.select("conv_id", "opener", "cut").join(first, "opener").where(F.col("place") < F.col("cut"))
             .select("conv_id", (F.col("place") + 1).alias("depth"), "a", "b", "words"))
    own = (numbered.drop("size").join(openings.select("conv_id", "cut", "given"), "conv_id")
           .where(F.col("place") >= F.col("cut"))
           .select("conv_id", (F.col("place") - F.col("cut") + F.col("given") + 1).alias("depth"), "a", "b", "words"))
    lengths = openings.select("conv_id", (F.col("given") + F.greatest(F.col("size") - F.col("cut"), F.lit(0))).alias("length"))
    return given.unionByName(own), lengths


def prefixes(turns: DataFrame, lengths: DataFrame) -> DataFrame:
    """Every prefix of every conversation, the empty one too: conv_id, depth, prefix, before, words, whole.

    ``prefix`` fingerprints the turns up to depth in 128 bits, ``before`` those up to the turn
    before; ``whole`` marks the conversation's full length.
    """
    salted = {"p": F.xxhash64(F.lit(3), "depth", "a", "b"), "q": F.xxhash64(F.lit(4), "depth", "b", "a")}
    run = running(turns, ["conv_id"], "depth", salted, F.bit_xor, lambda x, y: x.bitwiseXOR(y))
    last = F.struct(F.col("p").bitwiseXOR(salted["p"]).alias("p"), F.col("q").bitwiseXOR(salted["q"]).alias("q"))
    zero = F.lit(0).cast("long")
    root = lengths.select("conv_id", zero.alias("depth"), F.struct(zero.alias("p"), zero.alias("q")).alias("prefix"),
                          F.lit(None).cast("struct<p: long, q: long>").alias("before"), zero.alias("words"))
    return (run.select("conv_id", "depth", F.struct("p", "q").alias("prefix"), last.alias("before"), "words")
            .unionByName(root).join(lengths, "conv_id")
            .select("conv_id", "depth", "prefix", "before", "words", (F.col("depth") == F.col("length")).alias("whole")))


def member_digests(ends: DataFrame) -> DataFrame:
    """prefix, ends_sha256: SHA-256 of each prefix's conv_ids, ascending and joined by commas.

    Sorted tasks first join neighbouring ids into long strings; only these meet in a prefix's
    task, which hashes them one after the other and holds none of them.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.table({"p": batch["p"], "q": batch["q"], "first": batch["conv_id"],
                             "ids": batch["conv_id"].cast(pa.string())})
            runs = rows.group_by(["p", "q"], use_threads=False).aggregate([("first", "min"), ("ids", "list")])
            joined = [",".join(ids) for ids in runs["ids_list"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"p": runs["p"].combine_chunks(), "q": runs["q"].combine_chunks(),
                                              "first": runs["first_min"].combine_chunks(), "ids": pa.array(joined, pa.string())})

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for p, q, ids in zip(*[batch[c].to_pylist() for c in ("p", "q", "ids")]):
                if (p, q) == key:
                    state.update(b"," + ids.encode())
                    continue
                if key is not None:
                    done.append((*key, state.hexdigest()))
                key, state = (p, q), hashlib.sha256(ids.encode())
            yield _digest_rows(done)
        if key is not None:
            yield _digest_rows([(*key, state.hexdigest())])

    sorted_ids = ends.select("prefix.p", "prefix.q", "conv_id").repartitionByRange("p", "q", "conv_id")
    strings = (sorted_ids.sortWithinPartitions("p", "q", "conv_id")
               .mapInArrow(pieces, "p long, q long, first long, ids string"))
    return (strings.repartition("p", "q").sortWithinPartitions("p", "q", "first")
            .mapInArrow(hashes, "p long, q long, ends_sha256 string").select(F.struct("p", "q").alias("prefix"), "ends_sha256"))


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    p, q, digests = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_pydict({"p": pa.array(p, pa.int64()), "q": pa.array(q, pa.int64()),
                                       "ends_sha256": pa.array(digests, pa.string())})


def subtree_totals(tree: DataFrame, values: list[str], folder: str) -> DataFrame:
    """id and, for each of ``values``, its sum over the node's whole subtree.

    ``tree`` has id, parent (null for roots) and the values, not null. Every round stores its
    tree below ``folder``. A node carries up what was spliced out between it and its parent.
    """
    spark = tree.sparkSession
    up = [f"{v}_up" for v in values]
    alive = tree.select("id", "parent", *values, *[F.lit(0).cast("long").alias(u) for u in up])
    rounds: list[DataFrame] = []
    while True:
        coin = [F.xxhash64(F.lit(len(rounds)), i).bitwiseAND(F.lit(1)) == 1 for i in (F.col("id"), F.col("child"))]
        children = alive.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("id")).agg(
            F.count("*").alias("children"), F.max("id").alias("child"), *[F.sum(u).alias(f"{u}_child") for u in up])
        path = f"{folder}/{len(rounds)}"
        (alive.join(children, "id", "left").withColumn("kind", F.when(F.col("children").isNull(), "leaf").when(
            (F.col("children") == 1) & F.col("parent").isNotNull() & coin[0] & ~coin[1], "link").otherwise("node"))
         .write.parquet(path))
        now = spark.read.parquet(path)
        rounds.append(now)
        if now.where(F.col("kind") != "leaf").isEmpty():
            break
        links = now.where(F.col("kind") == "link").select(
            F.col("id").alias("parent"), F.col("parent").alias("_parent"),
            *[(F.col(v) + F.col(u)).alias(f"_{u}") for v, u in zip(values, up)])
        rest = now.where(F.col("kind") != "link").join(links, "parent", "left").select(
            "id", F.coalesce("_parent", "parent").alias("parent"), "kind", *values,
            *[(F.col(u) + F.coalesce(f"_{u}", F.lit(0))).alias(u) for u in up])
        raked = rest.where((F.col("kind") == "leaf") & F.col("parent").isNotNull()).groupBy(F.col("parent").alias("id")).agg(
            *[F.sum(F.col(v) + F.col(u)).alias(f"_{v}") for v, u in zip(values, up)])
        alive = rest.where(F.col("kind") == "node").join(raked, "id", "left").select(
            "id", "parent", *[(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values], *up)
    known = None
    for number, now in reversed(list(enumerate(rounds))):
        leaves = now.where(F.col("kind") == "leaf").select("id", *values)
        known = leaves if known is None else known.unionByName(leaves)
        links = now.where(F.col("kind") == "link").select(
            "id", "child", *[(F.col(v) + F.col(f"{u}_child")).alias(f"_{v}") for v, u in zip(values, up)])
        path = f"{folder}/back-{number}"
        (links.join(known.withColumnRenamed("id", "child"), "child")
         .select("id", *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values]).write.parquet(path))
        known = known.unionByName(spark.read.parquet(path))
    return known


def prefix_trie(turns: DataFrame, opener: Column | None = None, length: Column | None = None, longest: int = 0) -> DataFrame:
    """Nodes of the trie of all conversations (conv_id, turn, role, text).

    A node is a distinct sequence of first turns; conversations that start with it are its
    members. Turns are ordered by turn, null first, and equal ones by content. Returns conv_id
    (the smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves (childless nodes
    of its subtree), saved_tokens (words that storing each shared turn once saves in its subtree)
    and ends_sha256 (see ``member_digests``). ``opener``, ``length`` and ``longest``: see ``share_openings``.
    An empty table has no nodes, not even a root.
    """
    spark = turns.sparkSession
    ship_package(spark)
    folder = job_dir(spark, "trie")
    number_rows(hashed_turns(turns), "conv_id", ["turn", "a", "b"], f"{folder}/sorted").write.parquet(f"{folder}/turns")
    numbered = spark.read.parquet(f"{folder}/turns")
    rows, lengths = share_openings(numbered, F.col("conv_id") if opener is None else opener,
                                   F.lit(0) if length is None else length, longest)
    prefixes(rows, lengths).write.parquet(f"{folder}/prefixes")
    every = spark.read.parquet(f"{folder}/prefixes")
    nodes = every.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("before").alias("before"),
        F.count("*").alias("n_convs"), F.max("words").alias("words"))
    children = nodes.groupBy(F.col("before").alias("prefix")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("prefix").alias("before"), F.col("conv_id").alias("parent_conv_id"),
                           F.col("n_convs").alias("parent_convs"))
    ends = member_digests(every.where("whole").select("prefix", "conv_id"))
    (nodes.join(children, "prefix", "left").join(ends, "prefix", "left").join(parents, "before", "left")
     .select("conv_id", "depth", "parent_conv_id", "parent_convs", "n_convs",
             F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
             ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
             F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256")).write.parquet(f"{folder}/nodes"))
    nodes = spark.read.parquet(f"{folder}/nodes")
    # Nodes with the same members form a chain without branches, which is compressed at once.
    chains = nodes.groupBy(F.struct("conv_id", "n_convs").alias("id")).agg(
        F.min(F.struct("depth", F.struct(F.col("parent_conv_id").alias("conv_id"), F.col("parent_convs").alias("n_convs"))
                       .alias("up"))).alias("top"),
        F.sum("saved").alias("saved"), F.max((F.col("n_children") == 0).cast("long")).alias("leaves"))
    chains = chains.select("id", F.when(F.col("top.depth") > 0, F.col("top.up")).alias("parent"), "saved", "leaves")
    totals = subtree_totals(chains, ["saved", "leaves"], f"{folder}/rounds").select(
        F.col("id.conv_id").alias("conv_id"), F.col("id.n_convs").alias("n_convs"),
        F.col("saved").alias("_saved"), F.col("leaves").alias("n_leaves"))
    run = running(nodes, ["conv_id", "n_convs"], "depth", {"_upto": F.col("saved")}, F.sum, lambda x, y: x + y)
    return run.join(totals, ["conv_id", "n_convs"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("_saved") - F.col("_upto") + F.col("saved")).alias("saved_tokens"), "ends_sha256")
