"""Connected components on chains, stars and odd graphs."""

import random

from shoppulse.operators.graph import connected_components


def components(spark, nodes, edges):
    out = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(edges, "a string, b string"))
    return {r["node"]: (r["component"], r["size"]) for r in out.collect()}


def test_badly_ordered_chain_of_two_thousand_nodes(spark):
    order = [f"{k:05d}" for k in range(2000)]
    random.Random(5).shuffle(order)
    found = components(spark, order, list(zip(order, order[1:])))
    assert set(found.values()) == {("00000", 2000)}


def test_loops_repeats_and_lonely_nodes(spark):
    found = components(spark, ["a", "b", "c", "z"], [("b", "a"), ("a", "b"), ("c", "c"), ("x", "b")])
    assert found == {"a": ("a", 3), "b": ("a", 3), "x": ("a", 3), "c": ("c", 1), "z": ("z", 1)}
