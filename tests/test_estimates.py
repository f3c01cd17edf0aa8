"""Estimates stay within their bounds of the exact answers, and models rank as they promise."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from compare import duck, duck_rows
from shoppulse.operators import changes as C
from shoppulse.plans import activity, devices, models, orders
from shoppulse.plans import reference_sql as R


def test_distinct_counts_are_close(spark, data_root):
    folder = f"{data_root}/sf0.01"
    con = duck(folder)
    exact = dict(duck_rows(con, R.DAU_BY_DAY))
    found = {r["log_date"]: r["dau_estimate"] for r in activity.approx_dau_by_day(spark, folder).collect()}
    assert found.keys() == exact.keys() and all(abs(found[d] - n) <= 0.05 * n for d, n in exact.items())
    accounts = dict(duck_rows(con, R.LOGS_CTE + """SELECT mid, count(DISTINCT uid) FROM events
                                                   WHERE evid = 'coupon' AND uid IS NOT NULL GROUP BY mid"""))
    found = {r["mid"]: r["accounts_estimate"] for r in devices.approx_coupon_accounts_per_device(spark, folder).collect()}
    assert found.keys() == accounts.keys() and all(abs(found[m] - n) <= 0.05 * n for m, n in accounts.items())


def test_frequent_items_are_all_found(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = dict(duck_rows(duck(folder), R.LOGS_CTE + """SELECT itemid, count(*) FROM events
                                                         WHERE evid = 'coupon' AND itemid IS NOT NULL GROUP BY itemid"""))
    found = {r["itemid"]: r["est_coupons"] for r in devices.approx_top_items(spark, folder).collect()}
    total = sum(exact.values())
    assert {i for i, n in exact.items() if n >= 0.01 * total} <= found.keys()
    assert all(exact[i] >= 0.005 * total and abs(n - exact[i]) <= 0.1 * exact[i] for i, n in found.items())


def test_amount_quantiles_are_close_in_rank(spark, data_root):
    folder = f"{data_root}/sf0.01"
    amounts = defaultdict(list)
    for day, amount in duck_rows(duck(folder), R.CHANGES_CTE + "SELECT create_date, amount FROM otable"):
        amounts[day].append(amount)
    rows = orders.approx_order_amount_quantiles(spark, folder).collect()
    assert {r["create_date"]: r["orders"] for r in rows} == {d: len(a) for d, a in amounts.items()}
    for r in rows:
        day = sorted(amounts[r["create_date"]])
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value, slack = round(r[name], 6), 0.01 * len(day) + 1
            low, high = bisect_left(day, value) + 1, bisect_right(day, value)
            assert low <= high and low - slack <= q * len(day) <= high + slack


def test_changed_rows_become_json(spark):
    pair = "array<struct<name: string, value: string>>"
    rows = [(1, [([], [("a", "1"), ("b", None), ("A", 'x"y'), ("a", "2")]), ([("a", "1")], [])]), (1, None), (2, []), (3, None)]
    rows[1] = rows[0]
    entries = spark.createDataFrame(rows, f"seq long, rows array<struct<before: {pair}, after: {pair}>>")
    found = C.row_json(entries).select("seq", "row_index", F.from_json("value", "map<string,string>").alias("v")).collect()
    assert [tuple(r) for r in found] == [(1, 0, {"a": "2", "A": 'x"y'})]


def test_abuse_scores_rank_reviewed_devices(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    scores = {r["mid"]: r["fraud_score"] for r in models.abuse_device_classifier(spark, folder, f"{scratch}/model").collect()}
    con = duck(folder)
    assert scores.keys() == {m for m, in duck_rows(con, R.LOGS_CTE + "SELECT DISTINCT mid FROM f WHERE mid IS NOT NULL")}
    verdicts = duck_rows(con, "SELECT mid, lower(trim(verdict)) FROM device_reviews WHERE lower(trim(verdict)) IN ('fraud', 'ok')")
    fraud = [scores[m] for m, v in verdicts if v == "fraud" and m in scores]
    fine = sorted(scores[m] for m, v in verdicts if v == "ok" and m in scores)
    above = sum(bisect_left(fine, s) + bisect_right(fine, s) for s in fraud) / 2
    assert above / (len(fraud) * len(fine)) >= 0.85
    assert PipelineModel.load(f"{scratch}/model").stages
