"""The shop database's change feed: filter, route, explode and fold row images.

An entry is (seq, database_name, table_name, entry_type, event_type, executed_at,
rows). Re-delivered entries repeat their seq with identical content. Filters run
before the dedup and the explode, so only kept entries are shuffled or copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.functions.images import image_json, image_map

SHOP_PATTERN = "mall.*"
ROWDATA = "ROWDATA"
INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"
ORDER_TABLE = "order_info"
USER_TABLE = "user_info"
PAYMENT_TABLE = "payment_info"
# Insert routes: table name -> topic.
INSERT_ROUTES = {ORDER_TABLE: "order", USER_TABLE: "user"}


def one_per_seq(entries: DataFrame) -> DataFrame:
    return entries.dropDuplicates(["seq"])


def is_shop_rowdata(pattern: str = SHOP_PATTERN):
    """Row-data entry whose database.table wholly matches pattern."""
    qualified = F.concat(F.col("database_name"), F.lit("."), F.col("table_name"))
    return F.coalesce((F.col("entry_type") == ROWDATA) & qualified.rlike(f"^(?:{pattern})$"),
                      F.lit(False))


def shop_rowdata(entries: DataFrame, pattern: str = SHOP_PATTERN) -> DataFrame:
    """Kept entries: row data of the shop schema; markers and other schemas dropped."""
    return entries.where(is_shop_rowdata(pattern))


def topic_of() -> F.Column:
    route = None
    for table, topic in INSERT_ROUTES.items():
        cond = F.col("table_name") == table
        route = F.when(cond, F.lit(topic)) if route is None else route.when(cond, F.lit(topic))
    return F.when(F.col("event_type") == INSERT, route)


def routed_entries(entries: DataFrame, pattern: str = SHOP_PATTERN) -> DataFrame:
    """Kept inserts into order_info or user_info, with their topic."""
    kept = shop_rowdata(entries, pattern).withColumn("topic", topic_of())
    return kept.where(F.col("topic").isNotNull())


def explode_rows(entries: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of rows: row_index (0-based), before, after."""
    cols = keep if keep is not None else [c for c in entries.columns if c != "rows"]
    return entries.select(*cols, F.posexplode("rows").alias("row_index", "image")).select(
        *cols, F.col("row_index").cast("int").alias("row_index"),
        F.col("image.before").alias("before"), F.col("image.after").alias("after"))


def routed_records(entries: DataFrame, pattern: str = SHOP_PATTERN) -> DataFrame:
    """Routed rows: seq, row_index, topic, executed_at, fields (map of the after-image)."""
    kept = one_per_seq(routed_entries(entries, pattern)
                       .select("seq", "topic", "executed_at", "rows"))
    rows = explode_rows(kept, ["seq", "topic", "executed_at"])
    return rows.select("seq", "row_index", "topic", "executed_at",
                       image_map(F.col("after")).alias("fields"))


def routed_json(entries: DataFrame, pattern: str = SHOP_PATTERN) -> DataFrame:
    """seq, row_index, topic, value: each routed row as one JSON object of strings."""
    rec = routed_records(entries, pattern)
    return rec.select("seq", "row_index", "topic", F.to_json("fields").alias("value"))


def row_json(entries: DataFrame) -> DataFrame:
    """Every changed row with a non-empty after-image, folded into JSON: seq, row_index, value."""
    e = one_per_seq(entries.where(F.exists("rows", lambda r: F.size(r["after"]) > 0))
                    .select("seq", "rows"))
    rows = explode_rows(e, ["seq"]).where(F.size("after") > 0)
    return rows.select("seq", "row_index", image_json(F.col("after")).alias("value"))


def exploded_counts(entries: DataFrame) -> DataFrame:
    """seq, row_index, table_name, event_type, n_before, n_after for every changed row."""
    e = one_per_seq(entries.where(F.size("rows") > 0)
                    .select("seq", "table_name", "event_type", "rows"))
    rows = explode_rows(e, ["seq", "table_name", "event_type"])
    return rows.select("seq", "row_index", "table_name", "event_type",
                       F.size("before").alias("n_before"), F.size("after").alias("n_after"))


def field(fields_col: str, name: str) -> F.Column:
    return F.try_element_at(F.col(fields_col), F.lit(name))
