"""Row images of the change feed: arrays of (name, value) pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_wins(image: Column) -> Column:
    """Pairs of an image keeping only the last occurrence of each name (null names dropped)."""
    return F.filter(
        image,
        lambda x, i: x["name"].isNotNull()
        & ~F.exists(F.slice(image, i + 2, F.greatest(F.size(image), F.lit(1))),
                    lambda y: y["name"] == x["name"]))


def image_map(image: Column) -> Column:
    """Image as map<name, value>: a repeated name takes its last value, null values drop out."""
    pairs = F.filter(last_wins(image), lambda x: x["value"].isNotNull())
    return F.map_from_entries(F.transform(pairs, lambda x: F.struct(x["name"], x["value"])))


def image_json(image: Column) -> Column:
    """Image as one JSON object of strings."""
    return F.to_json(image_map(image))


def has_name(image: Column, name: str) -> Column:
    return F.exists(image, lambda x: x["name"] == F.lit(name))


def last_value(image: Column, name: str) -> Column:
    """Value of the last pair named name (null when absent or null)."""
    hits = F.filter(image, lambda x: x["name"] == F.lit(name))
    return F.get(hits, F.size(hits) - 1)["value"]
