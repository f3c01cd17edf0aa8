"""Orders: records of the order topic parsed, checked, masked and kept one per id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions import orders as of
from shoppulse.functions.images import has_name, last_value
from shoppulse.functions.times import utc_day
from shoppulse.operators import changes as ch

ORDER_FIELDS = ["id", "province_id", "consignee", "order_comment", "consignee_tel",
                "order_status", "payment_way", "user_id", "img_url", "total_amount",
                "expire_time", "delivery_address", "create_time", "operate_time", "tracking_no",
                "parent_order_id", "out_trade_no", "trade_body"]


def order_records(entries: DataFrame) -> DataFrame:
    """Order-topic rows as text fields: seq, row_index and the 18 order fields."""
    rec = ch.routed_records(entries).where(F.col("topic") == "order")
    return rec.select("seq", "row_index", *[ch.field("fields", n).alias(n) for n in ORDER_FIELDS])


def checked(records: DataFrame) -> DataFrame:
    """Adds reason (null when the record loads), amount (exact), create_date, create_hour."""
    return records.select(
        "*",
        of.reject_reason(F.col("id"), F.col("total_amount"), F.col("create_time")).alias("reason"),
        of.exact_amount(F.col("total_amount")).alias("amount"),
        of.create_date(F.col("create_time")).alias("create_date"),
        of.create_hour(F.col("create_time")).alias("create_hour"))


def parsed(records: DataFrame) -> DataFrame:
    """Valid records typed: total_amount as double, create_date and create_hour cut."""
    c = checked(records).where(F.col("reason").isNull())
    return c.select("seq", "row_index", "id", "user_id", "province_id", "order_status",
                    "payment_way", "consignee_tel", F.trim("total_amount")
                    .cast("double").alias("total_amount"), "create_time", "create_date", "create_hour")


def rejected(records: DataFrame) -> DataFrame:
    """Records that cannot be loaded: seq, row_index, id, reason."""
    c = checked(records).where(F.col("reason").isNotNull())
    return c.select("seq", "row_index", "id", "reason")


def masked(records: DataFrame) -> DataFrame:
    return records.select("seq", "row_index",
                          of.mask_phone(F.col("consignee_tel")).alias("masked_tel"))


def date_hour(records: DataFrame) -> DataFrame:
    """Records whose create_time holds a space: seq, row_index, create_date, create_hour."""
    r = records.where(of.has_space(F.col("create_time")))
    return r.select("seq", "row_index", of.create_date(F.col("create_time")).alias("create_date"),
                    of.create_hour(F.col("create_time")).alias("create_hour"))


def order_rows(records: DataFrame) -> DataFrame:
    """Loadable records as order-table rows, before keeping one per id.

    Columns: seq, row_index, the 18 fields (total_amount double, consignee_tel
    masked), create_date, create_hour and amount, the exact decimal used for sums.
    The clear phone number is never stored.
    """
    c = checked(records).where(F.col("reason").isNull())
    cols = []
    for n in ORDER_FIELDS:
        if n == "total_amount":
            cols.append(F.trim("total_amount").cast("double").alias("total_amount"))
        elif n == "consignee_tel":
            cols.append(of.mask_phone(F.col("consignee_tel")).alias("consignee_tel"))
        else:
            cols.append(F.col(n))
    return c.select("seq", "row_index", *cols, "create_date", "create_hour", "amount")


def latest_per_id(rows: DataFrame) -> DataFrame:
    """One row per id, from the record with the largest (seq, row_index).

    max over a struct led by (seq, row_index) aggregates partially before the
    shuffle on id, and replayed copies cannot change it, so no separate dedup runs.
    """
    rest = [c for c in rows.columns if c not in ("id", "seq", "row_index")]
    latest = rows.groupBy("id").agg(F.max(F.struct("seq", "row_index", *rest)).alias("o"))
    return latest.select(*[F.col("id") if n == "id" else F.col(f"o.{n}").alias(n)
                           for n in ORDER_FIELDS],
                         *[F.col(f"o.{n}").alias(n) for n in ("create_date", "create_hour",
                                                              "amount")])


def order_table(records: DataFrame) -> DataFrame:
    """The order table: 18 fields, create_date, create_hour and the exact amount."""
    return latest_per_id(order_rows(records))


def placed_orders(entries: DataFrame) -> DataFrame:
    """When each order of the order table was placed: id, user_id, create_date, total_amount, amount, placed_at.

    placed_at is the executed_at of the change entry that the order's row came from.
    """
    rec = ch.routed_records(entries).where(F.col("topic") == "order")
    rec = rec.select("seq", "row_index", F.col("executed_at").alias("placed_at"),
                     *[ch.field("fields", n).alias(n) for n in ("id", "user_id", "total_amount", "create_time")])
    rows = checked(rec).where(F.col("reason").isNull())
    kept = ["user_id", "create_date", "total_amount", "amount", "placed_at"]
    last = rows.withColumn("total_amount", F.trim("total_amount").cast("double")).groupBy("id").agg(
        F.max(F.struct("seq", "row_index", *kept)).alias("o"))
    return last.select("id", *[F.col(f"o.{n}").alias(n) for n in kept])


def payments(entries: DataFrame) -> DataFrame:
    """Rows inserted into the shop's payment table: order_id, paid_at (re-delivered entries repeat theirs)."""
    kept = ch.shop_rowdata(entries).where((F.col("table_name") == ch.PAYMENT_TABLE) & (F.col("event_type") == ch.INSERT))
    rows = ch.explode_rows(kept.select("executed_at", "rows"), ["executed_at"])
    return rows.select(last_value(F.col("after"), "order_id").alias("order_id"), F.col("executed_at").alias("paid_at"))


def order_changes(entries: DataFrame) -> DataFrame:
    """Kept row changes of the order_info table: seq, row_index, event_type, executed_at, images."""
    kept = ch.shop_rowdata(entries).where(F.col("table_name") == ch.ORDER_TABLE)
    kept = kept.select("seq", "event_type", "executed_at", "rows")
    return ch.explode_rows(kept, ["seq", "event_type", "executed_at"])


def current_state(entries: DataFrame) -> DataFrame:
    """Orders after applying inserts, updates and deletes in (seq, row_index) order.

    The last change per id wins; a delete as the last change removes the order.
    """
    rows = order_changes(entries).where(F.col("event_type").isin(ch.INSERT, ch.UPDATE, ch.DELETE))
    is_delete = F.col("event_type") == ch.DELETE
    key = F.when(is_delete, last_value(F.col("before"), "id")).otherwise(
        last_value(F.col("after"), "id"))
    wanted = ["order_status", "total_amount", "operate_time", "tracking_no"]
    rows = rows.select(key.alias("id"), "seq", "row_index", is_delete.alias("deleted"),
                       *[last_value(F.col("after"), n).alias(n) for n in wanted])
    last = (rows.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.max(F.struct("seq", "row_index", "deleted", *wanted)).alias("o")))
    return (last.where(~F.col("o.deleted"))
            .select("id", *[F.col(f"o.{n}").alias(n) for n in wanted],
                    F.col("o.seq").alias("last_seq")))


def status_history(entries: DataFrame) -> DataFrame:
    """id, version, order_status, valid_from, valid_to: every unbroken stretch of an order in one status.

    Changes apply as in ``current_state``. A delete ends the order's stretch; stretches that still
    last have a null valid_to. Null is a status like any other.
    """
    rows = order_changes(entries).where(F.col("event_type").isin(ch.INSERT, ch.UPDATE, ch.DELETE))
    gone = F.col("event_type") == ch.DELETE
    changes = rows.select(F.when(gone, last_value(F.col("before"), "id")).otherwise(last_value(F.col("after"), "id")).alias("id"),
                          "seq", "row_index", "executed_at",
                          F.struct(gone.alias("gone"), F.when(~gone, last_value(F.col("after"), "order_status")).alias("status"))
                          .alias("now")).where(F.col("id").isNotNull()).dropDuplicates(["seq", "row_index"])
    by_id = Window.partitionBy("id").orderBy("seq", "row_index")
    before = F.coalesce(F.lag("now").over(by_id), F.struct(F.lit(True).alias("gone"), F.lit(None).cast("string").alias("status")))
    turns = changes.withColumn("_before", before).where(~F.col("now").eqNullSafe(F.col("_before")))
    turns = turns.withColumn("valid_to", F.lead("executed_at").over(by_id)).where(~F.col("now.gone"))
    return turns.select("id", F.row_number().over(by_id).alias("version"), F.col("now.status").alias("order_status"),
                        F.col("executed_at").alias("valid_from"), "valid_to")


def disagreements(table: DataFrame, state: DataFrame, rejects: DataFrame) -> DataFrame:
    """Orders on which the order table and the shop database disagree, each with a finding.

    table: see ``order_table``; state: see ``current_state``; rejects: see ``rejected``. Findings are
    deleted (only the table has the order), rejected or never_inserted (only the database has it,
    with or without a rejected record) and amount (the database's amount is unusable or another one).
    """
    ours = table.select("id", "create_date", F.col("total_amount").alias("table_amount"), "amount", F.lit(True).alias("listed"))
    theirs = state.select("id", F.col("total_amount").alias("database_amount"), F.lit(True).alias("stored"))
    refused = rejects.where(F.col("id").isNotNull()).select("id").distinct().withColumn("refused", F.lit(True))
    both = ours.join(theirs, "id", "full").join(refused, "id", "left")
    same = F.coalesce(of.exact_amount(F.col("database_amount")) == F.col("amount"), F.lit(False))
    finding = (F.when(F.col("stored").isNull(), F.lit("deleted"))
               .when(F.col("listed").isNull(), F.when(F.col("refused"), F.lit("rejected")).otherwise(F.lit("never_inserted")))
               .when(~same, F.lit("amount")))
    return (both.select("id", finding.alias("finding"), "create_date", "table_amount", "database_amount")
            .where(F.col("finding").isNotNull()))


def status_transitions(entries: DataFrame) -> DataFrame:
    """Per (change_date, from_status, to_status): updates that changed order_status."""
    rows = ch.one_per_seq(ch.shop_rowdata(entries)
                          .where((F.col("table_name") == ch.ORDER_TABLE) &
                                 (F.col("event_type") == ch.UPDATE))
                          .select("seq", "event_type", "executed_at", "rows"))
    rows = ch.explode_rows(rows, ["seq", "executed_at"])
    both = has_name(F.col("before"), "order_status") & has_name(F.col("after"), "order_status")
    frm = last_value(F.col("before"), "order_status")
    to = last_value(F.col("after"), "order_status")
    changed = rows.where(both).select(utc_day(F.col("executed_at")).alias("change_date"),
                                      frm.alias("from_status"), to.alias("to_status"))
    changed = changed.where(~F.col("from_status").eqNullSafe(F.col("to_status")))
    return (changed.groupBy("change_date", "from_status", "to_status")
            .agg(F.count("*").alias("changes")))


def user_registrations(entries: DataFrame) -> DataFrame:
    """Per UTC date of executed_at: user-topic rows and distinct non-null ids."""
    rec = ch.routed_records(entries).where(F.col("topic") == "user")
    rec = rec.select(utc_day(F.col("executed_at")).alias("reg_date"),
                     ch.field("fields", "id").alias("id"))
    return rec.groupBy("reg_date").agg(F.count("*").alias("records"),
                                       F.count_distinct("id").alias("accounts"))
