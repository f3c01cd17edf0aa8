"""Small hand-made tables through whole jobs."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from shoppulse.operators import activity as A
from shoppulse.operators import alerts as AL
from shoppulse.operators import dashboard as D
from shoppulse.operators import traffic
from shoppulse.operators.models import hourly_forecast
from shoppulse.plans import alerts, orders
from shoppulse.streaming.sources import logs_from_records

DOC = "doc_id string, mid string, uids array<string>, item_ids array<string>, events array<string>, ts long"


def test_daily_devices_and_dashboard_totals(spark):
    launches = spark.createDataFrame([("2024-03-02", "a"), ("2024-03-02", "a"), ("2024-03-03", "a"), ("2024-03-03", "b"),
                                      ("2024-03-03", "c")], "log_date string, mid string")
    seen = spark.createDataFrame([("dau:2024-03-01", "b"), ("other", "z")], "set_key string, mid string")
    days = A.daily_devices(launches, seen)
    assert sorted(map(tuple, days.collect())) == [("2024-03-01", 1, 1), ("2024-03-02", 1, 1), ("2024-03-03", 3, 1)]
    requests = spark.createDataFrame([(1, "dau", "2024-03-03"), (2, "dau", "2024-03-09")],
                                     "request_id long, metric_id string, req_date string").withColumn("asked_at", F.current_timestamp())
    table = spark.createDataFrame([("2024-03-03", "2.50"), ("2024-03-03", "1.25")], "create_date string, amount string")
    found = D.totals(requests, days, table.withColumn("amount", F.col("amount").cast("decimal(38,9)"))).collect()
    values = {(r["request_id"], r["position"]): r["value"] for r in found}
    assert list(values[k] for k in sorted(values)) == [3.0, 1.0, 3.75, 0.0, 0.0, None]


def test_overlapping_backfills_leave_one_index(spark, data_root, scratch):
    folder, indexes = f"{data_root}/sf0.001", []
    for name, ranges in (("a", [("2024-03-01", "2024-03-07"), ("2024-03-05", "2024-03-14")]),
                         ("b", [("2024-03-05", "2024-03-14"), ("2024-03-01", "2024-03-07"), ("2024-03-01", "2024-03-07")])):
        for first, last in ranges:
            alerts.coupon_alert_backfill(spark, folder, first, last, f"{scratch}/{name}")
        rows = alerts._index(spark, folder, f"{scratch}/{name}").drop("source").collect()
        indexes.append(sorted(map(repr, rows)))
    assert indexes[0] == indexes[1]
    merged = alerts.alert_index_upsert(spark, folder).drop("source").collect()
    assert indexes[0] == sorted(map(repr, merged))


def test_compaction_keeps_last_writes_and_all_without_id(spark):
    rows = [(1, "a", 9), (2, "a", 5), (2, "a", 5), (3, None, 1), (4, None, 1), (4, None, 1), (5, "A", 2)]
    writes = spark.createDataFrame([(w, d, "m", ["u"], ["i"], ["e"], t) for w, d, t in rows], f"write_id long, {DOC}")
    once = AL.compacted(writes)
    assert sorted((r["write_id"], r["doc_id"], r["ts"]) for r in once.collect()) == [(2, "a", 5), (3, None, 1), (4, None, 1), (5, "A", 2)]
    assert sorted(map(repr, AL.compacted(once.unionByName(writes)).collect())) == sorted(map(repr, once.collect()))


def test_alerted_accounts(spark):
    found = AL.account_orders(spark.createDataFrame([("m_1", "m", ["a", "b"]), ("n_1", "n", ["a"])], "alert_id string, mid string, uids array<string>"),
                              spark.createDataFrame([("a", 1.5), ("a", 2.0), ("c", 9.0)], "user_id string, amount double"))
    assert sorted(map(tuple, found.collect())) == [("a", 2, 2, 2, 3.5), ("b", 1, 1, 0, None)]


def test_orders_of_a_date_read_one_partition(spark, data_root, scratch):
    folder, day = f"{data_root}/sf0.001", "2024-03-05"
    orders.order_ingest_stream(spark, folder, out=f"{scratch}/orders")
    stored = orders.orders_for_date(spark, folder, day, table=f"{scratch}/orders")
    assert "PartitionFilters: [isnotnull(create_date" in stored._jdf.queryExecution().toString()
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, orders.orders_for_date(spark, folder, day).collect()))


def test_lateness_across_blocks(spark):
    times = [100, 50, 700, 90, 701, 800, 20, 3000, 10]
    rows = spark.createDataFrame([(k, datetime.fromtimestamp(1709600000 + t, timezone.utc)) for k, t in enumerate(times)],
                                 "seq long, received_at timestamp")
    assert [tuple(r)[1:] for r in traffic.lateness(rows, block=2).collect()] == [tuple(r)[1:] for r in traffic.lateness(rows).collect()]
    assert tuple(traffic.lateness(rows, block=2).first())[1:] == (9, 4, 3, 0)


def test_forecast_leans_on_recent_days(spark):
    days = [(f"2024-03-{d:02d}", "10", 100.0 if d < 20 else 200.0) for d in range(1, 28)]
    rows = {r["hour"]: r for r in hourly_forecast(spark.createDataFrame(days, "create_date string, create_hour string, amount double")).collect()}
    assert len(rows) == 24 and rows["10"]["days_used"] == 27 and rows["09"]["forecast_amount"] == 0
    assert 150 < rows["10"]["forecast_amount"] < 200 and rows["10"]["forecast_date"] == "2024-03-28"


def test_kafka_records_become_logs(spark):
    records = spark.createDataFrame([(bytearray(b"{}"), 1, 5)], "value binary, partition int, offset long").withColumn(
        "timestamp", F.timestamp_seconds(F.lit(7)))
    assert tuple(logs_from_records(records).select("seq", "value").first()) == ((1 << 48) + 5, "{}")
