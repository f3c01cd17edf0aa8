"""Sessions and topics kept live: late logs, stops, and messages that are sent or read again."""

import os

import pytest

from compare import spark_rows
from shoppulse.plans import delivery, logs, orders
from shoppulse.sinks import keyed
from shoppulse.sources import tables as T
from shoppulse.streaming import sessions, topics


def test_feeds_and_topics_run_side_by_side(monkeypatch):
    steps = []

    class Job:
        def __init__(self, *args):
            steps.append("start")

        def awaitTermination(self):
            steps.append("wait")

        def stop(self):
            pass

    monkeypatch.setattr(topics, "publish_stream", Job)
    monkeypatch.setattr(topics, "load_stream", Job)
    monkeypatch.setattr(topics, "read_topic", lambda *args: None)
    delivery.deliver(None, None, None, "out")
    assert steps == ["start"] * 2 + ["wait"] * 2 + ["start"] * 4 + ["wait"] * 4


def test_audit_before_anything_was_sent(spark, scratch):
    assert sorted(map(tuple, delivery.delivery_audit(spark, scratch).collect())) == [(t, 0, 0, 0) for t in sorted(topics.TOPICS)]


def test_status_history(spark):
    def change(seq, event, status, row_id="1"):
        image = [("id", row_id)] + ([("order_status", status)] if status else [])
        return (seq, "mall", "order_info", "ROWDATA", event, f"2024-03-0{seq}", *(([(image, [])],) if event == "DELETE" else ([([], image)],)))

    schema = "seq long, database_name string, table_name string, entry_type string, event_type string, day string, " \
             "rows array<struct<before: array<struct<name: string, value: string>>, after: array<struct<name: string, value: string>>>>"
    from shoppulse.operators.orders import status_history
    rows = [change(1, "INSERT", "a"), change(2, "UPDATE", "a"), change(3, "UPDATE", None), change(4, "DELETE", None), change(5, "DELETE", None),
            change(6, "UPDATE", "b"), change(7, "UPDATE", "c"), change(7, "UPDATE", "c"), change(8, "DELETE", None, "2")]
    entries = spark.createDataFrame(rows, schema).selectExpr("*", "cast(day as timestamp) executed_at")
    found = status_history(entries).collect()
    assert sorted((r["id"], r["version"], r["order_status"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in found) == [
        ("1", 1, "a", 1, 3), ("1", 2, None, 3, 4), ("1", 3, "b", 6, 7), ("1", 4, "c", 7, None)]


def test_open_stretches_are_the_current_orders(spark, data_root):
    d = f"{data_root}/sf0.01"
    lasting = orders.order_status_history(spark, d).where("valid_to is null")
    assert spark_rows(lasting.select("id", "order_status")) == spark_rows(orders.order_current_state(spark, d).select("id", "order_status"))
