"""The log that completes an alert, against a plain search."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from shoppulse.operators import alerts as AL
from shoppulse.plans import alerts

START = datetime(2024, 3, 5, 10, tzinfo=timezone.utc)


def test_an_alert_is_raised_by_its_third_account_to_land(spark):
    # seq, second, account: the third account lands last but took its coupon first.
    rows = [(1, 20, "a"), (2, 30, "b"), (3, 40, "a"), (9, 5, "c"), (12, 50, "d"), (5, 900, "x")]
    events = spark.createDataFrame([(seq, START + timedelta(seconds=at), "m", uid, "coupon") for seq, at, uid in rows],
                                   "seq long, received_at timestamp, mid string, uid string, evid string")
    found = {r["alert_id"]: r["raised_seq"] for r in AL.raised_by(events.unionByName(events)).collect()}
    minute = int(START.timestamp()) // 60
    # Windows that end by 5:05 hold the coupon of c; later ones wait for d.
    assert found == {f"m_{minute + k}": 9 if k < 6 else 12 for k in range(0, 6)}


def test_report_equals_a_plain_search(spark, data_root):
    d = f"{data_root}/sf0.001"
    report = {r["alert_id"]: (r["raised_seq"], r["lag_ms"]) for r in alerts.alert_promptness_report(spark, d).collect()}
    assert set(report) == {r["alert_id"] for r in alerts.coupon_alerts(spark, d).collect()}
    events = alerts._events(spark, d, dedup=True).where("evid = 'coupon' AND uid IS NOT NULL")
    by_device = {}
    for r in events.select("seq", "mid", "uid", F.unix_millis("received_at").alias("at")).collect():
        by_device.setdefault(r["mid"], []).append((r["seq"], r["uid"], r["at"]))
    wanted = {}
    for r in alerts.alert_minute_key(spark, d).collect():
        accounts = set()
        for seq, uid, at in sorted(by_device[r["mid"]]):
            if r["window_end"] - AL.WINDOW_MS <= at < r["window_end"]:
                accounts.add(uid)
                if len(accounts) == 3:
                    wanted[r["alert_id"]] = min(seq, wanted.get(r["alert_id"], seq))
                    break
    assert {k: v[0] for k, v in report.items()} == wanted and min(v[1] for v in report.values()) >= 0
