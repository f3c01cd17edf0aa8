"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def per_class_sample(rows: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of every class of ``label``, chosen by a hash of ``key``.

    Each class is thinned by its own exact row count, so the sample's size does not grow
    with the table. Rows with a null label are left out. The same table gives the same
    sample on every run.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    place = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000))
    chosen: list[Column] = [(F.col(label) == r[label]) & (place < 1_000_000 * per_class / r["count"])
                            for r in counts]
    return rows.where(reduce(lambda a, b: a | b, chosen, F.lit(False)))
