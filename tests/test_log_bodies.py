"""Odd log bodies and amounts: what counts as a body, how it is stamped, what is set aside."""

import json

from pyspark.sql import functions as F

from shoppulse.functions import orders as of
from shoppulse.operators import logs as L

# Made up for the test: value, mid as read, or the reason it is rejected.
BODIES = [
    ('{"mid":"m"}', "m", None), (' {"mid":5,"o":{"a":[1]}} ', "5", None), ('{"mid":"a","mid":"b","ts":1,"ts":2}', "b", None),
    ("{}", None, "no_mid"), ('{"mid":"m"} x', None, "not_json"), ('{"mid":"m"}{"b":1}', None, "not_json"),
    ('{"mid":"m"},{"b":1}', None, "not_json"), ("{'mid':'m'}", None, "not_json"), ('{"mid":"m"}] x', None, "not_json"),
    ('{"mid":"m"', None, "not_json"), ("", None, "not_json"), ("[1]", None, "not_object"), ("null", None, "not_object"),
    (None, None, "null"), ('{"mid":"m","_end":"x"}', "m", None), ('{"mid":"m"},{"_end":"1"}', None, "not_json"),
]


def _raw(spark):
    return spark.createDataFrame([(k, b[0]) for k, b in enumerate(BODIES)], "seq long, value string").withColumn(
        "received_at", F.timestamp_millis(F.lit(1709600000123)))


def test_bodies_and_rejects_split_all_logs(spark):
    read = {r["seq"]: r["mid"] for r in L.bodies(_raw(spark), ["mid"]).collect()}
    rejected = {r["seq"]: r["reason"] for r in L.rejects(_raw(spark)).collect()}
    assert read == {k: b[1] for k, b in enumerate(BODIES) if b[2] in (None, "no_mid")}
    assert rejected == {k: b[2] for k, b in enumerate(BODIES) if b[2]}


def test_every_body_is_stamped(spark):
    stamped = {r["seq"]: json.loads(r["value"]) for r in L.stamped(_raw(spark)).collect()}
    assert stamped == {0: {"mid": "m", "ts": 1709600000123}, 1: {"mid": 5, "o": {"a": [1]}, "ts": 1709600000123},
                       2: {"mid": "b", "ts": 1709600000123}, 3: {"ts": 1709600000123},
                       14: {"mid": "m", "_end": "x", "ts": 1709600000123}}


def test_long_amount_is_set_aside(spark):
    rows = spark.createDataFrame([("1",), (" 12.5 ",), ("9" * 31,), ("1,2",), ("0.1234567894",), ("0.1234567890",)], "a string")
    reason = of.reject_reason(F.lit("1"), F.col("a"), F.lit("2024-03-01 10"))
    assert [r[0] for r in rows.select(reason).collect()] == [None, None, "long_amount", "bad_amount", "long_amount", None]


def test_numbers_keep_their_text(spark):
    # Made up for the test: mid as a number, beside strings that look like keys with numbers.
    bodies = {'{"mid":1.50}': "1.50", '{"ua":"\\"a\\": 1.5, b","n":7,"mid" : -1e2 }': "-1e2", '{"a":{"b":2.0},"mid":"3.10"}': "3.10",
              '{"mid":17,"x":0.5}': "17", '{"ua":"' + "x: 1.5 " * 3000 + '","mid":0.10}': "0.10"}
    rows = spark.createDataFrame([(k, b) for k, b in enumerate(bodies)], "seq long, value string").withColumn(
        "received_at", F.timestamp_millis(F.lit(0)))
    assert [r["mid"] for r in L.bodies(rows, ["mid"]).orderBy("seq").collect()] == list(bodies.values())
    broken = spark.createDataFrame([(1, '{"mid":01.5}'), (2, '{"mid":1.}'), (3, '{"mid":1.5')], "seq long, value string")
    assert L.bodies(broken.withColumn("received_at", F.timestamp_millis(F.lit(0))), ["mid"]).count() == 0
