"""Near-duplicate texts: an exact Jaccard join over word n-gram sets.

Most texts share few n-grams with any other, so the smallest hashes of each set, counted over
the corpus, rule most sets out. Of the remaining ones equal sets are put together. A larger
part of each set is ordered rare n-grams first; two sets that link must share one of their
first n-grams, which groups them into small families. Inside a family, the n-grams that sets
have in common are counted for many pairs at once, which keeps large families of edited copies
cheap; small families are compared many at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.llm.shingles import shingle_sets, slices
from shoppulse.operators.graph import component_labels
from shoppulse.session import job_dir, ship_package

#: Sets link if their intersection is at least this percentage of their union.
SIMILAR_PERCENT = 75
#: Words in an n-gram.
NGRAM_WORDS = 5
#: So many of a set's smallest hashes are counted over the corpus before it is compared, and two
#: linked sets have at least so many of them in common. Three quarters are expected; the chance of
#: fewer than the second number is below 1e-10, like that of two n-grams with one hash.
PROBES, SHARED_PROBES = 32, 7
#: The same for the hashes that are ordered by rarity to find families.
ORDERED, SHARED_ORDERED = 256, 145
#: N-grams that one task holds of a family; larger families are compared block by block.
BLOCK_NGRAMS = 400_000
#: Families of at most this part of a block are compared many at a time, about so many sets together.
SMALL_PART, PACKED_SETS = 8, 500
#: N-grams that at least one in so many sets of a block holds are counted by a matrix product.
COMMON_PART = 16
#: Counts that a task holds at a time while it compares sets.
STEP_COUNTS = 1 << 19


def linked(common, a, b):
    """Whether sets of sizes a and b with so many n-grams in common link; for numbers or arrays."""
    return 100 * common >= SIMILAR_PERCENT * (a + b - common)


def _ranges(first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges that start at ``first`` and have these lengths, one range after another."""
    return np.repeat(first - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


class SharedCounts:
    """How many n-grams sets have in common, for many pairs at once.

    N-grams that many of the sets hold are counted by a matrix product, the others through
    lists of the sets that hold them. N-grams of a single set count nowhere.
    """

    def __init__(self, sets: list[np.ndarray], stored: np.ndarray) -> None:
        """stored: indexes of the sets that others are compared with."""
        total = len(sets)
        owner = np.repeat(np.arange(total), [len(s) for s in sets])
        _, gram, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        self.usual = np.bincount(owner, holders[gram], total) / np.maximum(np.bincount(owner, minlength=total), 1)
        common = holders * COMMON_PART >= total
        wide = common[gram]
        self.matrix = np.zeros((total, int(common.sum())), dtype=np.float32)
        self.matrix[owner[wide], (np.cumsum(common) - 1)[gram[wide]]] = 1
        self.stored_matrix = self.matrix[stored].T

        rare = ~wide & (holders[gram] > 1)
        owner, self.grams = owner[rare], gram[rare]
        self.sizes = np.bincount(owner, minlength=total)
        self.starts = np.cumsum(self.sizes) - self.sizes
        place = np.full(total, -1)
        place[stored] = np.arange(len(stored))
        held = place[owner] >= 0
        self.listed = place[owner[held]][np.argsort(self.grams[held], kind="stable")]
        self.lengths = np.bincount(self.grams[held], minlength=len(holders))
        self.lists = np.cumsum(self.lengths) - self.lengths
        #: What comparing each set with the stored ones takes, in counts.
        self.effort = len(stored) + np.bincount(owner, self.lengths[self.grams], total).astype(np.int64)

    def of(self, probes: np.ndarray) -> np.ndarray:
        """A row for each of these sets, with a column for each stored set."""
        sizes, width = self.sizes[probes], self.stored_matrix.shape[1]
        grams = self.grams[_ranges(self.starts[probes], sizes)]
        lengths = self.lengths[grams]
        rows = np.repeat(np.repeat(np.arange(len(probes)), sizes), lengths)
        met = np.bincount(rows * width + self.listed[_ranges(self.lists[grams], lengths)], minlength=len(probes) * width)
        return met.reshape(-1, width) + (self.matrix[probes] @ self.stored_matrix).astype(np.int64)


def join_sets(ids: list[int], labels: list[int], sides: list[int], sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all linked sets of one block, or of two blocks (sides 0 and 1).

    Sets with equal labels are connected already. At most one link per set comes back.
    """
    side, sizes = np.array(sides), np.array([len(s) for s in sets])
    two = bool(side.any())
    stored = np.flatnonzero(side == int(two))
    shared = SharedCounts(sets, stored)
    _, first, same = np.unique(labels, return_index=True, return_inverse=True)
    root, links = first[same], []

    def find(k: int) -> int:
        while root[k] != k:
            root[k] = root[root[k]]
            k = root[k]
        return k

    # In one block, the set with the most common n-grams comes first. Sets connected to it need
    # no comparison of their own: what they link to is either connected too or finds them itself.
    hub = int(np.argmax(shared.usual))
    probes = np.flatnonzero(side == 0)
    parts = [] if two else [np.array([hub])]
    steps = np.cumsum(shared.effort[probes]) // STEP_COUNTS
    parts += np.split(probes, np.flatnonzero(np.diff(steps)) + 1)
    for number, part in enumerate(parts):
        while (root[root] != root).any():
            root = root[root]
        if not two and number:
            part = part[root[part] != root[hub]]
        common = shared.of(part)
        row, column = np.nonzero((common > 0) & linked(common, sizes[part][:, None], sizes[stored][None, :]))
        a, b = part[row], stored[column]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
        for k in np.unique(a * len(sets) + root[b], return_index=True)[1]:
            one, other = find(a[k]), find(b[k])
            if one != other:
                root[max(one, other)] = min(one, other)
                links.append((ids[a[k]], ids[b[k]]))
    return links


def _surely_shared(least: int) -> Column:
    """Smallest hashes that a set of n has in common with each linked one; small sets are held whole."""
    return F.least(F.ceil(F.col("n") * SIMILAR_PERCENT / 100), F.lit(least))


def _sketch(documents: DataFrame, key: str, text: str) -> DataFrame:
    """id, size, fingerprint and smallest hashes of each text's set."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, texts in slices(zip(batch[key].tolist(), batch[text].tolist())):
                rows = []
                for k, grams in zip(ids, shingle_sets(texts, NGRAM_WORDS)):
                    grams = (grams >> np.uint64(1)).astype(np.int64)
                    rows.append((k, len(grams), blake2b(grams.tobytes(), digest_size=16).digest(), grams[:PROBES]))
                yield pd.DataFrame(rows, columns=["id", "n", "print", "probes"])

    return documents.select(key, text).mapInPandas(sketch, "id long, n long, print binary, probes array<long>")


def _full_sets(documents: DataFrame, key: str, text: str) -> DataFrame:
    """id and the whole set of each text."""

    def full(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, texts in slices(zip(batch[key].tolist(), batch[text].tolist())):
                sets = [(s >> np.uint64(1)).astype(np.int64) for s in shingle_sets(texts, NGRAM_WORDS)]
                yield pd.DataFrame({"id": ids, "grams": sets})

    return documents.select(key, text).mapInPandas(full, "id long, grams array<long>")


def _shared_by_two(postings: DataFrame) -> DataFrame:
    """The postings (gram, id, ...) whose n-gram another set holds too, with the number of sets."""
    counts = postings.groupBy("gram").agg(F.count("id").alias("sets")).where(F.col("sets") > 1)
    return postings.join(counts, "gram")


def _links(group: pd.DataFrame) -> pd.DataFrame:
    links = join_sets(*(group[c].tolist() for c in ("id", "label", "side", "grams")))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _stored(frame: DataFrame, folder: str, name: str) -> DataFrame:
    frame.write.parquet(f"{folder}/{name}")
    return frame.sparkSession.read.parquet(f"{folder}/{name}")


def _in_blocks(members: DataFrame) -> DataFrame:
    """The place (family, id, n, blocks, block, pack) of each member of a family of two or more.

    A place names the block, the family's number of blocks and, for small families, the pack that
    they share. It holds no n-grams, so that families can be dealt without moving whole sets.
    """
    size = (members.groupBy("family").agg(F.sum("n").alias("total"), F.count("id").alias("members"))
            .where(F.col("members") > 1).checkpoint())
    small = F.col("total") * SMALL_PART <= BLOCK_NGRAMS
    packs = size.where(small).agg(F.ceil(F.greatest(F.sum("total") / BLOCK_NGRAMS, F.sum("members") / PACKED_SETS))).first()[0]
    return (members.select("family", "id", "n").join(size, "family")
            .withColumn("blocks", F.ceil(F.col("total") / BLOCK_NGRAMS).cast("long"))
            .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
            .withColumn("pack", F.when(small, F.pmod(F.xxhash64("family"), F.lit(int(packs or 1)))))
            .select("family", "id", "n", "blocks", "block", "pack"))


def _join_within(dealt: DataFrame) -> DataFrame:
    """Links inside each block or pack."""
    return (dealt.select(F.when(F.col("pack").isNull(), F.col("family")).alias("family"), "pack", "block",
                         "id", F.col("id").alias("label"), F.lit(0).alias("side"), "grams")
            .groupBy("family", "pack", "block").applyInPandas(_links, "a long, b long").checkpoint())


def _candidate_links(families: DataFrame) -> DataFrame:
    """Links among the members (family, id, n, grams) of each family, enough to connect them.

    A family is dealt into blocks by hash, and blocks are joined on their own. The best linked
    set of every group found so far then stands for it, which connects most groups across
    blocks. Only sets outside the family's largest group are compared with all blocks, so a
    large family of copies costs one pass over its sets. The sets of families with several
    blocks are stored apart, so that these further steps move no others.
    """
    folder = job_dir(families.sparkSession, "near_duplicate_families")
    places = _stored(_in_blocks(families), folder, "places")
    dealt = places.join(families.select("id", "grams"), "id")
    several = places.where(F.col("blocks") > 1)
    if not several.take(1):
        return _join_within(dealt)
    dealt.withColumn("large", (F.col("blocks") > 1).cast("int")).write.partitionBy("large").parquet(f"{folder}/dealt")
    dealt = families.sparkSession.read.parquet(f"{folder}/dealt")
    links, sets = _join_within(dealt), dealt.where(F.col("large") == 1).select("id", "grams")
    nodes = several.select(F.col("id").alias("node"))
    groups = component_labels(nodes, links)
    degrees = links.groupBy("a").agg(F.count("*").alias("degree"))
    centres = (groups.join(degrees, F.col("node") == F.col("a"))
               .groupBy("component").agg(F.max_by("node", F.struct("degree", "node")).alias("id")).select("id"))
    links = links.unionByName(_join_within(
        _in_blocks(several.join(centres, "id", "left_semi")).join(sets, "id")))

    labels = component_labels(nodes, links).select(F.col("node").alias("id"), F.col("component").alias("label"))
    labelled = several.join(labels, "id")
    weights = labelled.groupBy("family", "label").agg(F.sum("n").alias("weight"))
    largest = (weights.groupBy("family")
               .agg(F.max_by("label", F.struct("weight", "label")).alias("largest"),
                    F.ceil((F.sum("weight") - F.max("weight")) / BLOCK_NGRAMS).cast("long").alias("open_blocks"))
               .where(F.col("open_blocks") > 0))
    labelled = labelled.join(largest, "family")
    columns = ["family", "id", "label"]

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))

    left_over = labelled.where(F.col("label") != F.col("largest")).select(
        *columns, F.lit(0).alias("side"), F.pmod(F.xxhash64("id"), F.col("open_blocks")).alias("open_block"),
        every("blocks").alias("block"))
    stored = labelled.select(*columns, F.lit(1).alias("side"), every("open_blocks").alias("open_block"), "block")
    across = (left_over.unionByName(stored).join(sets, "id").groupBy("family", "open_block", "block")
              .applyInPandas(_links, "a long, b long").checkpoint())
    return links.unionByName(across)


def near_duplicate_groups(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, n_shingles and component_id of every document; keys must be whole numbers.

    A document's set holds its distinct five-word n-grams, A-Z lower-cased; a shorter text has
    its whole word sequence, one without words none. Two documents link if intersection is at
    least 75% of union. ``component_id`` is the smallest key reachable over links, the
    document itself included. Empty texts link to nothing. Repeated rows share their key.
    """
    spark = documents.sparkSession
    ship_package(spark)
    folder = job_dir(spark, "near_duplicates")

    sketches = _stored(_sketch(documents, key, text), folder, "sketches")
    filled = sketches.where(F.col("n") > 0)
    probes = filled.select("id", "n", F.xxhash64("print").alias("set"), F.explode("probes").alias("gram"))
    known = (probes.groupBy("gram").agg(F.min("set").alias("first"), F.max("set").alias("last"))
             .where(F.col("first") < F.col("last")).select("gram"))
    seen = probes.select("gram", "id", "n").join(known, "gram").groupBy("id", "n").agg(F.count("gram").alias("shared"))
    likely = _stored(seen.where(F.col("shared") >= _surely_shared(SHARED_PROBES)).select("id").join(filled, "id")
                     .groupBy("print").agg(F.min("id").alias(key)).select(key), folder, "likely")

    sets = _stored(_full_sets(documents.join(likely, key, "left_semi").dropDuplicates([key]), key, text)
                   .withColumn("n", F.size("grams")), folder, "sets")
    shared = _shared_by_two(sets.select("id", "n", F.explode(F.slice("grams", 1, ORDERED)).alias("gram")))
    own = Window.partitionBy("id")
    # In the rare-first order, n-grams that no other set holds come first and use up the prefix.
    ordered = F.least("n", F.lit(ORDERED))
    lone = ordered - F.count("gram").over(own)
    prefix = ordered - _surely_shared(SHARED_ORDERED) + 1
    heads = _stored(shared.select("gram", "id", F.row_number().over(own.orderBy("sets", "gram")).alias("place"),
                                  (prefix - lone).alias("prefix"))
                    .where(F.col("place") <= F.col("prefix")).select("gram", "id"), folder, "heads")
    centres = heads.groupBy("gram").agg(F.min("id").alias("b"))
    near = heads.join(centres, "gram").select(F.col("id").alias("a"), "b").distinct()
    families = component_labels(near.select(F.col("a").alias("node")), near)
    members = (sets.join(families.select(F.col("node").alias("id"), F.col("component").alias("family")), "id")
               .select("family", "id", "n", "grams"))
    links = _candidate_links(members)
    joined = component_labels(links.select(F.col("a").alias("node")), links)

    groups = (filled.groupBy("print").agg(F.min("id").alias("id"))
              .join(joined.select(F.col("node").alias("id"), "component"), "id", "left")
              .select("print", F.coalesce("component", "id").alias("component")))
    return (sketches.join(groups, "print", "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id")))


def keep_one_per_group(documents: DataFrame, groups: DataFrame, key: str = "doc_id") -> DataFrame:
    """The document with the smallest key of every group, its columns as they are."""
    kept = groups.where(F.col("component_id") == F.col(key)).select(key).distinct()
    return documents.join(kept, key, "left_semi").select(documents.columns)
