"""Order lines joined live with their order and buyer, in whatever order the three arrive.

Lines, orders and buyers are stored by id. A batch looks only at lines that it can change: new
lines, lines of orders that are new or replaced, and lines of orders whose buyer changed. Lines
without an order wait in their table until the order arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoppulse.functions.images import last_value
from shoppulse.functions.times import utc_day
from shoppulse.operators import changes as C
from shoppulse.operators import orders as O
from shoppulse.sinks import serving
from shoppulse.sinks.serving import ServingTable
from shoppulse.streaming.jobs import start_batches

LINE_TABLE = "order_detail"
SALE_COLUMNS = ["detail_id", "order_id", "sku_id", "sku_num", "create_date", "province_id", "user_id", "user_level", "gender"]
_LATEST = ("seq", "row_index")


def sale_tables(out_dir: str) -> dict[str, ServingTable]:
    """The stream's tables. ``lines_by_order`` and ``orders_by_buyer`` find the rows that a change touches."""
    return {name: ServingTable(f"{out_dir}/{name}", keys, "changed_on", _LATEST) for name, keys in (
        ("lines", ("detail_id",)), ("lines_by_order", ("detail_id", "order_id")), ("orders", ("order_id",)),
        ("orders_by_buyer", ("order_id", "user_id")), ("buyers", ("user_id",)))} | {
        "sales": ServingTable(f"{out_dir}/sales", ("detail_id",), "changed_on", ("batch",))}


def _images(entries: DataFrame, table: str, events: list[str], fields: dict[str, str]) -> DataFrame:
    """After-images of a table's changes: the named fields, seq, row_index and the day of the change.

    The last image of an id counts; the first field is the id.
    """
    kept = C.shop_rowdata(entries).where((F.col("table_name") == table) & F.col("event_type").isin(events))
    rows = C.explode_rows(kept.select("seq", "executed_at", "rows"), ["seq", "executed_at"])
    rows = rows.select(*[last_value(F.col("after"), source).alias(name) for name, source in fields.items()],
                       "seq", "row_index", utc_day(F.col("executed_at")).alias("changed_on"))
    return rows.where(F.col(next(iter(fields))).isNotNull())


def order_lines(entries: DataFrame) -> DataFrame:
    return _images(entries, LINE_TABLE, [C.INSERT], {"detail_id": "id", "order_id": "order_id", "sku_id": "sku_id", "sku_num": "sku_num"})


def buyers(entries: DataFrame) -> DataFrame:
    return _images(entries, C.USER_TABLE, [C.INSERT, C.UPDATE], {"user_id": "id", "user_level": "user_level", "gender": "gender"})


def sale_orders(entries: DataFrame) -> DataFrame:
    rows = O.order_rows(O.order_records(entries))
    return rows.select(F.col("id").alias("order_id"), "province_id", "user_id", "create_date", "seq", "row_index",
                       F.col("create_date").alias("changed_on"))


def join_sales(lines: DataFrame, orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per line whose order is known; a buyer who is not known leaves nulls."""
    orders = orders.select("order_id", "create_date", "province_id", "user_id")
    return (lines.select("detail_id", "order_id", "sku_id", "sku_num").join(orders, "order_id")
            .join(accounts.select("user_id", "user_level", "gender"), "user_id", "left").select(*SALE_COLUMNS))


def sale_detail(entries: DataFrame) -> DataFrame:
    """The sales table of a whole change feed."""
    tables = sale_tables("")
    return join_sales(tables["lines"].resolve(order_lines(entries)), tables["orders"].resolve(sale_orders(entries)),
                      tables["buyers"].resolve(buyers(entries)))


def sale_detail_stream(changes: DataFrame, out_dir: str, checkpoint: str, trigger: str | None = "5 seconds") -> StreamingQuery:
    """Keep the sales table in out_dir equal to the join of all changes read so far."""
    tables = sale_tables(out_dir)

    def batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        df = df.persist()
        new = {"lines": order_lines(df).persist(), "orders": sale_orders(df).persist(), "buyers": buyers(df).persist()}
        for name, rows in (*new.items(), ("lines_by_order", new["lines"]), ("orders_by_buyer", new["orders"])):
            serving.write_batch(rows, tables[name], batch_id)

        def stored(name: str, keys: DataFrame) -> DataFrame:
            found = serving.lookup(spark, tables[name], keys, below=batch_id + 1)
            return keys.sparkSession.createDataFrame([], new[name.partition("_")[0]].schema) if found is None else found

        bought = stored("orders_by_buyer", new["buyers"].select("user_id")).select("order_id")
        touched = stored("lines_by_order", new["orders"].select("order_id").unionByName(bought)).select("detail_id")
        touched = touched.unionByName(new["lines"].select("detail_id")).distinct().persist()
        lines = stored("lines", touched).persist()
        orders = stored("orders", lines.select("order_id")).persist()
        sales = join_sales(lines, orders, stored("buyers", orders.select("user_id")))
        # A line that was moved to an unknown order leaves the table.
        rows = touched.join(sales, "detail_id", "left")
        serving.write_batch(rows.select(*SALE_COLUMNS, F.lit(batch_id).alias("batch"), F.coalesce("create_date", F.lit("none")).alias("changed_on")),
                            tables["sales"], batch_id)
        for frame in (df, *new.values(), touched, lines, orders):
            frame.unpersist()

    return start_batches(changes, batch, checkpoint, trigger)


def read_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    """The sales table: one row per line whose order is known."""
    return serving.read(spark, sale_tables(out_dir)["sales"]).where(F.col("order_id").isNotNull()).select(*SALE_COLUMNS)
