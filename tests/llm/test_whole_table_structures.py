"""Manifests, prefix tries and repeated passages against plain versions."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoppulse.llm import merkle, ordering, prefix_trie, repeated_passages


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([digest(*last[i:i + 3]) for i in range(0, len(last), 3)])
    return levels


def plain_path(levels, place):
    steps = []
    for level in levels[:-1]:
        first = place // 3 * 3
        steps.append("".join(level[first:place]) + "." + "".join(level[place + 1:first + 3]))
        place //= 3
    return steps


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_plain_trees(spark, levels):
    rows = [(k, source, f"text {k % 7}") for k, source in enumerate([None] + ["a"] * 31 + ["b"] * 2 + ["é"] * 9 + [""] * 4)]
    rows += [(5, "a", "text 5"), (5, "a", "text 5"), (None, "b", None)]
    leaves = spark.createDataFrame(rows, "doc_id long, source string, size string").select(
        "*", merkle.row_digest([F.col("doc_id"), F.col("source"), F.col("size")]).alias("leaf"))
    found = merkle.manifest(leaves, levels=levels).withColumn("folded", merkle.folded_root(F.col("leaf"), F.col("path"))).collect()

    def encoded(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, digest(*map(encoded, row))))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: plain_levels([leaf[2] for leaf in sorted(trees[name])]) for name in names}
    top = plain_levels([trees[name][-1][0] for name in names])
    wanted = sorted((leaf, trees[name][-1][0], top[-1][0], "/".join(plain_path(trees[name], at) + plain_path(top, place)))
                    for place, name in enumerate(names) for at, leaf in enumerate(trees[name][0]))
    assert sorted((r["leaf"], r["subroot"], r["root"], r["path"]) for r in found) == wanted
    assert all(r["folded"] == r["root"] for r in found)


def test_manifest_of_few_rows(spark):
    schema = "doc_id long, source string, leaf string"
    assert merkle.manifest(spark.createDataFrame([], schema)).collect() == []
    only = merkle.manifest(spark.createDataFrame([(1, None, "ab")], schema)).first()
    assert (only["subroot"], only["root"], only["path"]) == ("ab", "ab", "")


def plain_trie(rows, opener, length):
    """Nodes of the trie by their whole paths."""
    own = {}
    for conv_id, turn, role, text in rows:
        own.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    nodes = {}
    for conv_id in own:
        turns = [t[2:] for t in sorted(own[conv_id])]
        first = [t[2:] for t in sorted(own.get(opener(conv_id), []))][:length(conv_id)]
        turns = first + turns[length(conv_id):]
        for depth in range(len(turns) + 1):
            node = nodes.setdefault(tuple(turns[:depth]), {"members": [], "ends": []})
            node["members"].append(conv_id)
        node["ends"].append(conv_id)
    out = []
    for path, node in nodes.items():
        below = [p for p in nodes if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        saved = sum((len(nodes[p]["members"]) - 1) * len(re.findall(prefix_trie.WORD, p[-1][1])) for p in below if p)
        out.append((min(node["members"]), len(path), min(nodes[path[:-1]]["members"]) if path else None, len(node["members"]),
                    len(children), sum(not any(len(q) > len(p) and q[:len(p)] == p for q in below) for p in below), saved,
                    digest(",".join(map(str, sorted(node["ends"]))))))
    return sorted(out, key=repr)


def test_trie_equals_plain_version(spark, monkeypatch):
    monkeypatch.setattr(ordering, "BLOCK_PLACES", 4)
    rng = random.Random(2)
    rows = [(c, t, rng.choice(["user", None]), rng.choice(["a b", "a  b\n", None, "long " * 30]))
            for c in range(60) for t in range(rng.choice([1, 2, 5]))]
    long = [(t, "user", f"turn {t} of many") for t in range(40)]
    rows += [(c, *turn) for c, cut in [(70, 40), (71, 40), (72, 25), (73, 39)] for turn in long[:cut]]
    rows += [(74, None, "user", "x"), (74, None, "user", "x"), (74, 0, None, None)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("depth", F.lit("x"))
    conv_id = F.col("conv_id")
    for opener, length, longest in [(None, None, 0), (conv_id - conv_id % 7, conv_id % 3, 2)]:
        found = prefix_trie.prefix_trie(frame, opener, length, longest)
        wanted = plain_trie(rows, lambda c: c - c % 7 if longest else c, lambda c: c % 3 if longest else 0)
        assert sorted(map(tuple, found.collect()), key=repr) == wanted
    assert prefix_trie.prefix_trie(frame.limit(0)).collect() == []


def test_subtree_totals_of_deep_and_wide_trees(spark, tmp_path):
    parents = [None, *range(60), *[3] * 40, *range(61, 80), None]
    tree = spark.createDataFrame([(k, p, 1, k) for k, p in enumerate(parents)], "id long, parent long, n long, sum long")
    wanted = {k: [1, k] for k in range(len(parents))}
    for k in range(len(parents) - 1, -1, -1):
        if parents[k] is not None:
            wanted[parents[k]][0] += wanted[k][0]
            wanted[parents[k]][1] += wanted[k][1]
    found = prefix_trie.subtree_totals(tree, ["n", "sum"], f"{tmp_path}/rounds").collect()
    assert {r["id"]: [r["n"], r["sum"]] for r in found} == wanted and len(found) == len(parents)


@pytest.mark.parametrize("window", [3, 20, 35, 70])
def test_repeated_passages_equal_comparing_all_windows(spark, window):
    rng = random.Random(window)
    passage = [f"p{k}" for k in range(90)]
    texts = [None, "", " \n\t", "one", "a " * 100, "x" * 5000]
    for _ in range(60):
        words = [f"w{rng.randrange(900)}" for _ in range(rng.choice([2, 30, 200]))]
        cut = sorted(rng.sample(range(91), 2))
        edited = ["Edit" if rng.random() < 0.02 else w for w in passage[cut[0]:cut[1]]]
        texts.append("\n ".join(words[:9] + edited + words[9:]))
    texts += texts[10:14]
    rows = [(k if k != 3 else None, text) for k, text in enumerate(texts)] + [(20, texts[20]), (20, "another text")]
    split = [(key, (text or "").split()) for key, text in rows]
    counts = Counter(tuple(w[k:k + window]) for _, w in split for k in range(len(w) - window + 1))
    wanted = []
    for key, words in split:
        gone = {k + j for k in range(len(words) - window + 1) if counts[tuple(words[k:k + window])] > 1 for j in range(window)}
        wanted.append((key, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit(1))
    found = repeated_passages.remove_repeats(frame, window).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(wanted, key=repr)
    assert repeated_passages.remove_repeats(frame.limit(0), window).collect() == []
