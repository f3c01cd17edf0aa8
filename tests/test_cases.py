"""Hand-built cases. All rows below are made up for the tests."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from shoppulse.functions import orders as of
from shoppulse.functions.times import previous_day, valid_day
from shoppulse.operators import activity as A
from shoppulse.operators import alerts as AL
from shoppulse.operators import dashboard as D
from shoppulse.operators import graph as G
from shoppulse.operators import logs as L

BASE_MS = 1584093600000  # 2020-03-13 10:00:00 UTC


def _raw(spark, rows):
    """rows: (seq, epoch ms, body dict or text) -> an app_logs DataFrame."""
    data = [(seq, dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).replace(tzinfo=None),
             body if isinstance(body, str) or body is None else json.dumps(body))
            for seq, ms, body in rows]
    return spark.createDataFrame(data, "seq bigint, received_at timestamp, value string")


def _event(mid, uid, evid, item=1):
    return {"type": "event", "mid": mid, "uid": uid, "evid": evid, "itemid": item}


def _alert_logs(spark):
    spec = {
        "A": [("1", "coupon", 0), ("2", "coupon", 10), ("3", "coupon", 20)],
        "B": [("1", "coupon", 0), ("1", "coupon", 10), ("2", "coupon", 20)],
        "C": [("1", "coupon", 0), ("2", "coupon", 10), ("9", "clickItem", 15),
              ("3", "coupon", 20)],
        "D": [("1", "coupon", 0), ("2", "coupon", 10), ("3", "coupon", 20),
              ("9", "clickItem", 30)],
        "E": [("9", "clickItem", 0), ("1", "coupon", 10), ("2", "coupon", 20),
              ("3", "coupon", 30)],
        "F": [("1", "coupon", 0), ("2", "coupon", 10), ("3", "coupon", 300)],
        "G": [("1", "coupon", 0), ("2", "coupon", 10), (None, "coupon", 20)],
    }
    rows, seq = [], 0
    for mid, evs in spec.items():
        for uid, evid, sec in evs:
            seq += 1
            rows.append((seq, BASE_MS + sec * 1000, _event(mid, uid, evid)))
    rows.append((seq + 1, BASE_MS + 3600 * 1000, _event("Z", "5", "addCart")))
    return _raw(spark, rows)


def test_alert_rule_cases(spark):
    ev = L.events(_alert_logs(spark), extra=["itemid"])
    wins = AL.alerting_windows(ev).collect()
    ends = {}
    for r in wins:
        ends.setdefault(r.mid, set()).add((r.window_end - BASE_MS) // 1000)
    assert ends == {"A": set(range(25, 301, 5)), "D": {25, 30}, "E": {305, 310}}
    docs = AL.alert_documents(ev).collect()
    stored = {}
    for r in docs:
        stored.setdefault(r.mid, set()).add((r.ts - BASE_MS) // 1000)
    assert stored == {"A": {55, 115, 175, 235, 295, 300}, "D": {30}, "E": {310}}
    a = [r for r in docs if r.mid == "A"][0]
    assert a.uids == ["1", "2", "3"] and a.events == ["coupon", "coupon", "coupon"]
    assert AL.once_per_minute(AL.alerting_windows(ev)).count() == 8


def test_alert_sweep_equals_expanding_all_windows(spark):
    rng = random.Random(7)
    rows = []
    for seq in range(1, 900):
        mid = rng.choice(["m1", "m2", "m3"])
        evid = rng.choice(["coupon"] * 6 + ["clickItem", "addCart"])
        rows.append((seq, BASE_MS + rng.randrange(0, 9000) * 1000 + rng.randrange(1000),
                     _event(mid, str(rng.randrange(6)), evid)))
    ev = L.events(_raw(spark, rows), extra=["itemid"])
    is_click, coupon_uid = F.col("evid") == "clickItem", F.when(F.col("evid") == "coupon", F.col("uid"))
    for window, slide in (("5 minutes", "5 seconds"), ("100 seconds", "7 seconds")):
        full = (AL.windowed(ev, window, slide).groupBy("mid", "window_end")
                .agg(F.count_distinct(coupon_uid).alias("n_uids"), F.max(is_click).alias("click"))
                .where("n_uids >= 3 AND NOT click").selectExpr("mid", "unix_millis(window_end)", "n_uids"))
        found = sorted(map(tuple, AL.alerting_windows(ev, window, slide).collect()))
        assert found == sorted(map(tuple, full.collect())) and len(found) > 0


def test_window_tables_equal_expanding_all_windows_without_moving_them(spark):
    rng = random.Random(8)
    rows = [(seq, BASE_MS + rng.randrange(0, 1500) * 1000 + rng.choice([0, 1, 999]),
             _event(rng.choice(["m1", "m2"]), str(rng.randrange(6)), rng.choice(["coupon", "clickItem", "addCart"])))
            for seq in range(1, 120)]
    ev = L.events(_raw(spark, rows), extra=["itemid"])
    for window, slide in (("5 minutes", "5 seconds"), ("100 seconds", "7 seconds")):
        full = AL.windowed(ev, window, slide)
        counts, evidence = AL.window_counts(ev, window, slide), AL.evidence(ev, window, slide)
        assert sorted(map(tuple, counts.collect())) == sorted(
            map(tuple, full.groupBy("mid", "window_start", "window_end").count().collect()))
        expanded = full.groupBy("mid", "window_end").agg(*AL.evidence_aggs()).selectExpr(
            "mid", "unix_millis(window_end)", "uids", "item_ids", "events", "has_click")
        assert sorted(map(tuple, evidence.collect())) == sorted(map(tuple, expanded.collect()))
        # Windows are spelled out after the last shuffle: a count of what is shuffled stays near that of the events.
        for table in (counts, evidence):
            plan = table._jdf.queryExecution().optimizedPlan().toString()
            assert "Expand" not in plan and plan.index("Generate explode") < plan.index("Aggregate")


def test_phone_mask(spark):
    df = spark.createDataFrame([("13812345678",), ("0123456789",), ("+8613812345678",),
                                ("123456789",), (None,), ("",)], "t string")
    got = [r[0] for r in df.select(of.mask_phone(F.col("t"))).collect()]
    assert got == ["138****5678", "012****7899", "+86****2348", None, None, None]


def test_order_fields(spark):
    df = spark.createDataFrame([("2024-03-02 10:11:12.0", " 12.50 "), ("2024-03-02", "1,299.00"),
                                ("2024-03-02T10:11:12", "N/A"), ("2024-03-02 10", "-3"),
                                (None, "")], "c string, a string")
    got = df.select(of.create_date(F.col("c")), of.create_hour(F.col("c")),
                    of.exact_amount(F.col("a")).cast("double")).collect()
    assert [tuple(r) for r in got] == [("2024-03-02", "10", 12.5), (None, None, None),
                                       (None, None, None), ("2024-03-02", "10", -3.0),
                                       (None, None, None)]


def test_stamp_and_route(spark):
    raw = _raw(spark, [
        (1, 99, '{"a":1,"n":{"x":[1]},"ts":5,"type":"startup","mid":"m"}'),
        (2, 99, '{"type":"Startup","mid":"m"}'),
        (3, 99, '{"type":"event","mid":"m"}'),
        (4, 99, '{"mid":"m"}'),
        (5, 99, '[{"mid":"m"}]'),
        (6, 99, '{"mid":'),
        (7, 99, None),
        (8, 99, '{"type":"startup"}'),
    ])
    st = {r.seq: (r.topic, json.loads(r.value)) for r in L.stamped(raw).collect()}
    assert st[1] == ("startup", {"a": 1, "n": {"x": [1]}, "ts": 99, "type": "startup", "mid": "m"})
    assert [st[i][0] for i in (2, 3, 4)] == ["event", "event", "event"]
    rej = {r.seq: r.reason for r in L.rejects(raw).collect()}
    assert rej == {5: "not_object", 6: "not_json", 7: "null", 8: "no_mid"}


def test_first_launch_ties(spark):
    h = 3600 * 1000
    raw = _raw(spark, [
        (1, BASE_MS + 5 * 60 * 1000, {"type": "startup", "mid": "m", "uid": "late"}),
        (2, BASE_MS - h, {"type": "startup", "mid": "m", "uid": "early"}),
        (4, BASE_MS, {"type": "startup", "mid": "t", "uid": "b"}),
        (3, BASE_MS, {"type": "startup", "mid": "t", "uid": "a"}),
    ])
    got = {r.mid: (r.uid, r.seq) for r in A.first_launch(L.launches(raw)).collect()}
    assert got == {"m": ("early", 2), "t": ("a", 3)}


def test_dates(spark):
    df = spark.createDataFrame([("2020-03-01",), ("2021-01-01",), ("2021-02-30",),
                                (" 2021-01-01",), ("2021/01/01",)], "d string")
    got = df.select(valid_day(F.col("d")), F.when(valid_day(F.col("d")),
                                                   previous_day(F.col("d")))).collect()
    assert [tuple(r) for r in got] == [(True, "2020-02-29"), (True, "2020-12-31"), (False, None),
                                       (False, None), (False, None)]


def test_hour_compare_keeps_days_apart(spark):
    orders = spark.createDataFrame(
        [("2020-03-13", "09", 10), ("2020-03-13", "10", 20), ("2020-03-12", "10", 5),
         ("2020-03-12", "11", 7)], "create_date string, create_hour string, amount int"
    ).withColumn("amount", F.col("amount").cast("decimal(38,9)"))
    req = spark.createDataFrame(
        [(1, "order_amount", "2020-03-13", dt.datetime(2020, 3, 13)),
         (2, "dau", "2020-03-13", dt.datetime(2020, 3, 13)),
         (3, "order_amount", "2020-01-01", dt.datetime(2020, 3, 13))],
        "request_id bigint, metric_id string, req_date string, asked_at timestamp")
    got = {r.request_id: (r.today, r.yesterday) for r in D.hour_compare(req, orders).collect()}
    assert got[1] == ({"09": 10.0, "10": 20.0}, {"10": 5.0, "11": 7.0})
    assert got[2] == (None, None)
    assert got[3] == ({}, {})


def test_merge_index_upserts_by_id(spark):
    schema = "doc_id string, mid string, uids array<string>, item_ids array<string>, " \
             "events array<string>, ts bigint"
    old = spark.createDataFrame([(str(i), "m", ["a"], ["1"], ["coupon"], i) for i in range(1, 6)]
                                + [(None, "m", ["z"], [], [], 9), (None, "m", ["z"], [], [], 9)],
                                schema)
    new = spark.createDataFrame([("3", "m", ["b"], ["2"], ["coupon"], 30)],
                                schema.replace("doc_id", "alert_id"))
    merged = AL.merge_index(new, old)
    rows = merged.collect()
    assert len(rows) == 7
    assert [r.ts for r in rows if r.doc_id == "3"] == [30]
    again = AL.merge_index(new, merged.drop("source"))
    assert sorted(map(repr, again.drop("source").collect())) == \
        sorted(map(repr, merged.drop("source").collect()))


def test_root_resolution_matches_walk(spark):
    rng = random.Random(3)
    ids = [str(i) for i in range(60)]
    parent = {i: rng.choice(ids + [None, "x"]) if rng.random() < 0.8 else None for i in ids}
    parent["7"], parent["8"] = "8", "7"
    links = spark.createDataFrame(list(parent.items()), "id string, parent string")
    got = {r.id: (r.root_id, r.depth) for r in G.resolve_roots(links).collect()}
    for i in ids:
        seen, cur, depth = set(), i, 0
        while parent.get(cur) in parent and cur not in seen:
            seen.add(cur)
            cur, depth = parent[cur], depth + 1
        want = (None, None) if cur in seen else (cur, depth)
        assert got[i] == want, i


def test_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(f"mid:{rng.randrange(30)}", f"uid:{rng.randrange(40)}") for _ in range(45)]
    nodes = sorted({n for e in edges for n in e} | {"mid:lonely"})
    boss = {n: n for n in nodes}

    def find(x):
        while boss[x] != x:
            x = boss[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            boss[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in nodes}
    got = G.connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                                 spark.createDataFrame(edges, "a string, b string")).collect()
    assert {r.node: r.component for r in got} == comp
    assert all(r.size == sum(1 for n in nodes if comp[n] == r.component) for r in got)


def test_written_tables_read_back(spark, data_root, scratch):
    import os
    from shoppulse.plans import alerts, orders
    d = os.path.join(data_root, "sf0.001")
    first = alerts.alert_index_upsert(spark, d, index_out=f"{scratch}/index")
    assert sorted(map(repr, first.collect())) == \
        sorted(map(repr, alerts.alert_index_upsert(spark, d).collect()))
    state = orders.order_current_state(spark, d, out=f"{scratch}/state")
    assert state.count() == orders.order_current_state(spark, d).count()
