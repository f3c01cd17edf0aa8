"""Exact top-k search by inner product with branch and bound over columns.

Vectors lie column by column. A query adds up its scores one block of dimensions at a time;
what the remaining dimensions can still add is bounded by the vectors' remaining lengths
(Cauchy-Schwarz), and vectors that cannot reach the k-th best score any more are dropped
before the next block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoppulse.session import ship_package

#: Dimensions added between two rounds of pruning.
BLOCK_DIMENSIONS = 16
#: Queries are sent out in groups of at most this many; each group reads the table once.
QUERY_GROUP = 20_000


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite


def quantised(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down to a whole number."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def _tails(columns: np.ndarray) -> np.ndarray:
    """Lengths of the parts of all vectors from each block of dimensions on, and 0."""
    squares = columns.astype(np.float64) ** 2
    blocks = [squares[at:at + BLOCK_DIMENSIONS].sum(axis=0) for at in range(0, len(columns), BLOCK_DIMENSIONS)]
    return np.sqrt(np.cumsum([np.zeros(columns.shape[1]), *blocks[::-1]], axis=0)[::-1]) * (1 + 1e-9)


class Best:
    """The k best (score, id) so far of one query; ties go to the smaller id."""

    def __init__(self, k: int) -> None:
        self.k = k
        self.scores = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.int64)

    def least(self) -> float:
        return float(self.scores[-1]) if len(self.scores) == self.k else -np.inf

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        top = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[top], ids[top]


def search_block(query: np.ndarray, own: int, columns: np.ndarray, tails: np.ndarray, ids: np.ndarray,
                 best: Best) -> None:
    """Add the block's best vectors for one query, leaving out the query's own row."""
    rest = _tails(query[:, None])[:, 0]
    alive = np.flatnonzero(ids != own)
    scores = np.zeros(len(alive), dtype=np.int64)
    for step, at in enumerate(range(0, len(query), BLOCK_DIMENSIONS)):
        part = slice(at, at + BLOCK_DIMENSIONS)
        block = columns[part] if len(alive) == columns.shape[1] else columns[part, alive]
        scores = scores + query[part] @ block
        reach = scores + rest[step + 1] * tails[step + 1][alive]
        low = best.least()
        if len(alive) > best.k:
            surest = scores - rest[step + 1] * tails[step + 1][alive]
            low = max(low, float(np.partition(surest, -best.k)[-best.k]))
        kept = reach >= low - 0.5
        alive, scores = alive[kept], scores[kept]
    best.add(scores, ids[alive])


def top_k(vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """query_id, rank, key and score of the k vectors with the largest inner product per query.

    Components must be whole numbers and scores must fit 64 bits. ``is_query`` picks the
    queries among the rows; a query is never its own answer. Only vectors of the query's
    length take part, and fewer than k rows come back if there are fewer. Ties go to the
    smaller key.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    queries = vectors.where(is_query).select(key, vector)
    groups = max(1, -(-queries.count() // QUERY_GROUP))
    answers = None
    for group in range(groups):
        asked = queries.where(F.pmod(F.xxhash64(key), F.lit(groups)) == group).toPandas()
        found = _search(vectors, spark.sparkContext.broadcast(
            [(int(i), np.array(v, dtype=np.int64)) for i, v in zip(asked[key], asked[vector])]), k, key, vector)
        answers = found if answers is None else answers.unionByName(found)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), key)
    return (answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", key, "score"))


def _search(vectors: DataFrame, queries, k: int, key: str, vector: str) -> DataFrame:
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [Best(k) for _ in queries.value]
        for batch in batches:
            for size, rows in batch.groupby(batch[vector].map(len)):
                ids = rows[key].to_numpy(dtype=np.int64)
                columns = np.ascontiguousarray(np.array(rows[vector].tolist(), dtype=np.int64).reshape(len(ids), size).T)
                tails = _tails(columns)
                for (own, query), found in zip(queries.value, best):
                    if len(query) == size:
                        search_block(query, own, columns, tails, ids, found)
        for (own, _), found in zip(queries.value, best):
            if len(found.ids):
                yield pd.DataFrame({"query_id": own, key: found.ids, "score": found.scores})

    return vectors.select(key, vector).mapInPandas(search, f"query_id long, `{key}` long, score long")
