"""Launch credit, the daily funnel and the order audit on small made-up rows."""

from datetime import datetime, timezone

from shoppulse.operators import buyers as B
from shoppulse.operators.orders import disagreements


def at(day, hour, minute=0):
    return datetime(2024, 3, day, hour, minute, tzinfo=timezone.utc)


def test_orders_go_to_the_latest_launch_before_them(spark):
    launches = [(1, at(1, 9), "u"), (2, at(1, 12), "u"), (3, at(1, 12), "u"), (9, at(3, 8), "u"), (4, at(1, 1), None), (5, at(4, 0), "v")]
    rows = spark.createDataFrame([(s, t, u, f"ch{s}", None, "ios", "1") for s, t, u in launches],
                                 "seq long, received_at timestamp, uid string, ch string, area string, os string, vs string")
    orders = [("before", "u", at(1, 8)), ("tie", "u", at(1, 12)), ("later day", "u", at(2, 5)), ("early on day 3", "u", at(3, 7)),
              ("day 3", "u", at(3, 9)), ("no account", None, at(3, 9)), ("too soon", "v", at(3, 23))]
    placed = spark.createDataFrame([(i, u, "2024-03-01", 1.0, t) for i, u, t in orders],
                                   "id string, user_id string, create_date string, total_amount double, placed_at timestamp")
    found = {r["id"]: (r["launch_seq"], r["ch"]) for r in B.launch_credit(placed, rows.unionByName(rows)).collect()}
    assert found == {"before": (None, None), "tie": (3, "ch3"), "later day": (3, "ch3"), "early on day 3": (3, "ch3"),
                     "day 3": (9, "ch9"), "no account": (None, None), "too soon": (None, None)}


def test_funnel_steps_need_their_order(spark):
    logs = [("a", 8, "startup", None), ("a", 8, "event", "clickItem"), ("a", 9, "event", "addCart"),
            ("b", 8, "startup", None), ("b", 7, "event", "clickItem"), ("b", 9, "event", "addCart"),
            ("c", 8, "startup", None), ("c", 9, "event", "clickItem"), ("c", 8, "event", "addCart"), ("c", 10, "event", "addCart"),
            (None, 8, "startup", None)]
    topics = spark.createDataFrame([(u, at(1, h), t, e) for u, h, t, e in logs],
                                   "uid string, received_at timestamp, topic string, evid string")
    orders = spark.createDataFrame([("o1", "a", at(1, 8)), ("o2", "a", at(1, 10)), ("o3", "c", at(1, 10)), ("o4", "b", at(1, 11))],
                                   "id string, user_id string, placed_at timestamp")
    # The first payment is for an order placed before the cart was filled, the last one a day late.
    payments = spark.createDataFrame([("o1", at(1, 12)), ("o3", at(1, 10)), ("o2", at(2, 0))], "order_id string, paid_at timestamp")
    assert [tuple(r) for r in B.daily_funnel(topics, orders, payments).collect()] == [("2024-03-01", 3, 2, 2, 2, 1)]


def test_audit_names_each_disagreement(spark):
    table = spark.createDataFrame([(i, "2024-03-01", 2.5, "2.5") for i in ("same", "gone", "changed", "broken")],
                                  "id string, create_date string, total_amount double, amount string")
    table = table.withColumn("amount", table["amount"].cast("decimal(38,9)"))
    state = spark.createDataFrame([("same", " 2.50"), ("changed", "2.6"), ("broken", "x"), ("refused", None), ("unseen", "1")],
                                  "id string, total_amount string")
    rejects = spark.createDataFrame([("refused",), ("refused",), ("same",), (None,)], "id string")
    found = {r["id"]: r["finding"] for r in disagreements(table, state, rejects).collect()}
    assert found == {"gone": "deleted", "changed": "amount", "broken": "amount", "refused": "rejected", "unseen": "never_inserted"}
