"""Related items and the spread of risk, against plain versions on small made-up graphs."""

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from shoppulse.operators.graph import spread_risk
from shoppulse.operators.related import related_items


def ranked(baskets, k):
    shared = Counter(pair for items in baskets.values() for pair in permutations(items, 2))
    by_item = {}
    for (a, b), n in shared.items():
        by_item.setdefault(a, []).append((-n, b))
    return {(a, rank, b, -n) for a, found in by_item.items() for rank, (n, b) in enumerate(sorted(found)[:k], 1)}


@pytest.mark.parametrize("long_session", [0, 4, 1000])
def test_long_sessions_count_like_short_ones(spark, long_session):
    pick = random.Random(3)
    items = [f"i{n}" for n in range(40)]
    baskets = {s: set(pick.sample(items, pick.choice([1, 2, 3, 5, 12, 30]))) for s in range(60)}
    baskets[60] = set(items) | {f"only-here-{n}" for n in range(25)}
    rows = spark.createDataFrame([(s, i) for s, held in baskets.items() for i in held], "session long, itemid string")
    found = {tuple(r) for r in related_items(rows, k=3, long_session=long_session).collect()}
    assert found == ranked(baskets, 3)


def test_risk_solves_its_equations(spark):
    pick = random.Random(4)
    devices, accounts = [f"m{n}" for n in range(30)], [f"u{n}" for n in range(25)]
    edges = {(pick.choice(devices), pick.choice(accounts[:20])) for _ in range(32)} | {(d, "u20") for d in devices[:12]}
    edges |= {("far0", "x0"), ("far1", "x0"), ("far1", "x1"), ("far2", "x1"), ("clean", "x9")}
    nodes = sorted({n for e in edges for n in e} | set(devices) | {"alone", "alone-and-marked"})
    marked = {"m0", "far0", "alone-and-marked"}
    at = {n: i for i, n in enumerate(nodes)}
    link = np.zeros((len(nodes), len(nodes)))
    for a, b in edges:
        link[at[a], at[b]] = link[at[b], at[a]] = 1
    start = np.array([float(n in marked) for n in nodes])
    wanted = np.linalg.solve(np.eye(len(nodes)) - 0.5 * link / np.maximum(link.sum(axis=0), 1), 0.5 * start)
    found = {r["node"]: r["risk"] for r in spread_risk(
        spark.createDataFrame([(n, float(n in marked)) for n in nodes], "node string, start double"),
        spark.createDataFrame(sorted(edges), "a string, b string")).collect()}
    assert set(found) == set(nodes) and found["clean"] == found["alone"] == 0 and found["alone-and-marked"] == 0.5
    for n in nodes:
        assert found[n] == pytest.approx(wanted[at[n]], rel=0.01, abs=1e-15)


def test_risk_without_marked_nodes(spark):
    nodes = spark.createDataFrame([("a", 0.0), ("b", 0.0)], "node string, start double")
    assert {tuple(r) for r in spread_risk(nodes, spark.createDataFrame([("a", "b")], "a string, b string")).collect()} == {("a", 0.0), ("b", 0.0)}
