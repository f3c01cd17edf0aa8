"""Places and running values of rows in groups of any size, without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Running values are taken in blocks of this many places and carried from block to block.
BLOCK_PLACES = 1024

_PART_BITS = 33


def number_rows(rows: DataFrame, group: str, order: list[str], folder: str) -> DataFrame:
    """Add ``place`` (from 0) of each row in its group's order and ``size``, the group's rows.

    Rows are sorted over all tasks at once and stored in the new ``folder``; only the number of
    rows that each task holds of a group is carried on. ``group`` must not be null; in ``order``
    nulls come first. Equal rows take neighbouring places.
    """
    (rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
     .withColumn("_at", F.monotonically_increasing_id()).write.parquet(folder))
    stored = rows.sparkSession.read.parquet(folder).withColumn("_part", F.shiftright("_at", _PART_BITS))
    runs = stored.groupBy(group, "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    runs = runs.select(group, "_part", "_first",
                       (F.sum("_n").over(Window.partitionBy(group).orderBy("_part")) - F.col("_n")).alias("_before"),
                       F.sum("_n").over(Window.partitionBy(group)).alias("size"))
    return (stored.join(runs, [group, "_part"])
            .select(*rows.columns, (F.col("_at") - F.col("_first") + F.col("_before")).alias("place"), "size"))


def running(rows: DataFrame, group: list[str], place: str, values: dict[str, Column],
            total: Callable[[Column], Column], join: Callable[[Column, Column], Column]) -> DataFrame:
    """Add the running ``total`` of each value up to and with the row, by ascending ``place``.

    ``join`` adds up two totals. A group is cut into blocks of BLOCK_PLACES places; the
    blocks' totals, far fewer than the rows, are then run over the group.
    """
    blocked = rows.withColumns({f"_{name}": value for name, value in values.items()}).withColumn(
        "_block", F.floor(F.col(place) / BLOCK_PLACES))
    inside = Window.partitionBy(*group, "_block").orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (blocked.groupBy(*group, "_block").agg(*[total(F.col(f"_{n}")).alias(f"_{n}") for n in values])
               .select(*group, "_block", *[total(F.col(f"_{n}")).over(earlier).alias(f"_{n}_before") for n in values])
               .where(F.col(f"_{next(iter(values))}_before").isNotNull()))
    here = blocked.select(*rows.columns, "_block", *[total(F.col(f"_{n}")).over(inside).alias(f"_{n}") for n in values])
    return here.join(carried, [*group, "_block"], "left").select(
        *[F.col(c) for c in rows.columns],
        *[F.when(F.col(f"_{n}_before").isNull(), F.col(f"_{n}")).otherwise(join(F.col(f"_{n}"), F.col(f"_{n}_before")))
          .alias(n) for n in values])
