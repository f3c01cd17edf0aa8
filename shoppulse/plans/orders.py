"""Change-feed routing, order intake and revenue jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.operators import changes as C
from shoppulse.operators import orders as O
from shoppulse.operators import revenue as R
from shoppulse.session import use_utc
from shoppulse.sinks import live_tables, serving
from shoppulse.sinks.tables import replace_table
from shoppulse.sources import tables as T

DEFAULT_DAY = "2024-03-02"
ORDER_COLUMNS = O.ORDER_FIELDS + ["create_date", "create_hour"]


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return T.db_changes(spark, data_dir)


def order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.order_records(_changes(spark, data_dir))


def order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order table with the exact decimal ``amount`` kept for sums."""
    return O.order_table(order_records(spark, data_dir))


def change_rowdata_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = C.shop_rowdata(_changes(spark, data_dir))
    return C.one_per_seq(kept.select("seq", "database_name", "table_name", "event_type",
                                     F.size("rows").alias("n_rows")))


def change_route_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    routed = C.routed_entries(_changes(spark, data_dir))
    return C.one_per_seq(routed.select("seq", "table_name", "topic"))


def change_explode_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.exploded_counts(_changes(spark, data_dir))


def change_row_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.row_json(_changes(spark, data_dir))


def change_feed_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.routed_json(_changes(spark, data_dir))


def order_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.parsed(order_records(spark, data_dir))


def order_rejects(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Order records that cannot be loaded, with the reason; written to out when given."""
    rejected = O.rejected(order_records(spark, data_dir))
    return replace_table(rejected, out) if out else rejected


def order_date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.date_hour(order_records(spark, data_dir))


def order_mask_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.masked(order_records(spark, data_dir))


def order_ingest_stream(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The order table as the order-intake stream leaves it (batch form).

    With out, the order table is stored in that folder, as the stream would leave it there.
    """
    if out:
        table = live_tables.orders(out)
        serving.store(table.resolve(O.order_rows(order_records(spark, data_dir))), table)
        return serving.read(spark, table).select(*ORDER_COLUMNS)
    return order_table(spark, data_dir).select(*ORDER_COLUMNS)


def order_current_state(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Current orders after inserts, updates and deletes; written to out (by id) when given."""
    state = O.current_state(_changes(spark, data_dir))
    return replace_table(state, out, cluster_by=["id"]) if out else state


def order_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders on which the dashboard's order table and the shop database disagree, to correct reported revenue."""
    records = order_records(spark, data_dir)
    return O.disagreements(O.order_table(records), O.current_state(_changes(spark, data_dir)), O.rejected(records))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.status_transitions(_changes(spark, data_dir))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every status each order has had, with its start and end, to see how long orders wait in each."""
    return O.status_history(_changes(spark, data_dir))


def user_registrations_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.user_registrations(_changes(spark, data_dir))


def _orders_of(spark: SparkSession, data_dir: str, day: str, table: str | None) -> DataFrame:
    """The day's orders from the stored order table, when there is one.

    table is the folder that order intake writes to, as a batch or as a stream. An order whose
    record was replaced counts on the day of its last record only. Without a stored table it is
    rebuilt from the change feed.
    """
    if table is None:
        return order_table(spark, data_dir)
    return serving.read(spark, live_tables.orders(table), [day])


def order_amount_total(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY,
                       table: str | None = None) -> DataFrame:
    return R.amount_on(_orders_of(spark, data_dir, day, table), day)


def order_amount_by_hour(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY,
                         table: str | None = None) -> DataFrame:
    return R.amount_by_hour_on(_orders_of(spark, data_dir, day, table), day)


def hourly_revenue_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hourly(order_table(spark, data_dir))


def hour_amount_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hour_maps(order_table(spark, data_dir))


def order_amount_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.by_dimension(order_table(spark, data_dir), "province_id")


def order_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.by_dimension(order_table(spark, data_dir), "payment_way")


def top_buyers_by_amount(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return R.top_buyers(order_table(spark, data_dir), k)


def orders_for_date(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY,
                    table: str | None = None) -> DataFrame:
    return R.for_date(_orders_of(spark, data_dir, day, table), day)


def approx_order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.amount_quantiles(order_table(spark, data_dir))


def order_root_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoppulse.operators.graph import resolve_roots
    t = order_table(spark, data_dir).select("id", F.col("parent_order_id").alias("parent"))
    return resolve_roots(t)
