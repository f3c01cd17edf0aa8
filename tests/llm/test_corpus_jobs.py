"""Archives, page text, search, near-duplicates, leaks, mixing and shards against plain versions."""

import hashlib
import random
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shoppulse.llm import contamination, mixing, near_duplicates, nearest, page_text, sharding, warc
from shoppulse.operators.graph import component_labels

DOCUMENTS = "doc_id long, text string, source string, score double"


def sentence(rng, words):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Copies, edited copies, a shared passage, and odd texts."""
    rng = random.Random(4)
    base, passage = [sentence(rng, rng.choice([3, 9, 40, 300])) for _ in range(40)], sentence(rng, 30)
    out = [None, "", " \n", "one", "ONE", "a b c d", "a b c d e", "x" * 9000]
    for text in base:
        words = text.split()
        for _ in range(rng.choice([0, 1, 4])):
            edited = list(words)
            for _ in range(rng.choice([0, 0, 1, 2])):
                edited[rng.randrange(len(edited))] = "edit"
            out.append(" ".join(edited))
        out += [text, f"{text} {passage}"]
    return out


def test_near_duplicates_equal_comparing_all_pairs(spark, texts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_NGRAMS", 500)
    rng = random.Random(9)
    long = sentence(rng, 90).split()
    family = [" ".join("edit" if k in edits else w for k, w in enumerate(long))
              for edits in (set(rng.sample(range(90), rng.choice([0, 1, 2, 3, 4]))) for _ in range(60))]
    texts = texts + family
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(rows).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        k: (len(s), group[k]) for k, s in enumerate(sets)}


def test_small_families_are_compared_many_at_a_time(spark):
    rows = [(k - k % 2, k, 5, [10 * (k // 2) + g for g in range(5)]) for k in range(2400)]
    families = spark.createDataFrame(rows, "family long, id long, n long, grams array<long>")
    dealt = near_duplicates._in_blocks(families)
    assert dealt.select("pack", "block").distinct().count() == 5 and dealt.where("pack is null").count() == 0
    found = {tuple(sorted(link)) for link in near_duplicates._candidate_links(families).collect()}
    assert found == {(k, k + 1) for k in range(0, 2400, 2)}


def test_whole_sets_are_moved_once_beside_a_large_family(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_NGRAMS", 500)
    read = spark.sparkContext.accumulator(0)

    @F.udf("array<long>")
    def grams(family):
        read.add(1)
        return [10 * family + g for g in range(5)]

    rows = [(0 if k < 200 else k - k % 2, k, 5) for k in range(400)]
    families = spark.createDataFrame(rows, "family long, id long, n long").withColumn("grams", grams("family"))
    links = near_duplicates._candidate_links(families)
    found = component_labels(links.select(F.col("a").alias("node")), links).collect()
    assert {(r["component"], r["node"]) for r in found} == {(family, k) for family, k, _ in rows}
    assert read.value == len(rows)


def test_large_family_of_edited_copies_is_joined_fast():
    rng = np.random.default_rng(3)
    base, sets = np.arange(400), []
    for k in range(1200):
        kept = np.delete(base, rng.choice(400, rng.integers(20, 90), replace=False))
        sets.append(np.sort(np.concatenate([kept, 1000 * (k + 1) + np.arange(400 - len(kept))])))
    held = np.zeros((len(sets), 400), dtype=np.float32)
    for k, s in enumerate(sets):
        held[k, s[s < 400]] = 1
    common = held @ held.T
    near = 100 * common >= 75 * (800 - common)
    np.fill_diagonal(near, True)
    group = np.arange(len(sets))
    while (lower := np.where(near, group, len(sets)).min(axis=1)).tolist() != group.tolist():
        group = lower
    ids = list(range(len(sets)))
    started = time.process_time()
    links = near_duplicates.join_sets(ids, ids, [0] * len(ids), sets)
    assert time.process_time() - started < 5
    found = list(ids)
    for a, b in links:
        old, new = max(found[a], found[b]), min(found[a], found[b])
        found = [new if g == old else g for g in found]
    assert found == group.tolist() and 1 < len(set(found)) < len(ids)


def test_archives_round_trip_with_revisits(spark, tmp_path):
    long, odd = "é" * 600, "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 40
    pages = [(1, "http://a/", long), (2, None, long), (3, "http://b/\r\nX: y", long), (4, "u", "short"),
             (5, "u", "short"), (6, "u", None), (7, "u", odd)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(frame, f"{tmp_path}/out")
    found = {r["id"]: r for r in warc.read_archives(spark, f"{tmp_path}/out").collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in found.items()} == {
        1: ("revisit", 3), 2: ("revisit", 3), **{k: ("response", None) for k in range(3, 8)}}
    for key, _, html in pages:
        raw = (html or "").encode()
        assert (found[key]["payload_bytes"], found[key]["payload_digest"]) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert found[key]["payload"] in (None, html or "")


def test_article_without_template(spark):
    page = ("<html><head><title>T</title><script>var a='<p>';</script></head><body><div class='menu'><a href='/'>Home</a></div>"
            "<div id='main-text'><h1>Head {0}</h1><p>One &amp; <b>two</b>{0}<p>three<br>four&nbsp;<a title='>' href='x'>five</a>"
            "<ul><li>six{0}<li>seven</ul><form><button>Go</button></form><div class='user-comments'>me too {0}</div></div>"
            "<div>All rights</div><footer>end</footer></body></html>")
    rows = [(k, "http://Site.example/x", page.format(k)) for k in range(4)] + [(8, None, None), (9, "x", "<p>only")]
    found = {r["page_id"]: r["text"] for r in page_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[2] == "Head 2 One & two2 three four five six2 seven"
    assert found[8] == "" and found[9] == "only"


def page_texts(spark, pages):
    rows = [(k, "http://site.example/x", page) for k, page in enumerate(pages)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r["text"] for r in sorted(found, key=lambda r: r["page_id"])]


def test_wrappers_named_after_a_part_keep_the_article(spark):
    article = "<div class='article-header'><h1>Head {0}</h1></div><p>Text {0} of a page</p><div class='share'>Send {0}</div>"
    replies = "<div id='comments'><p>A much longer reply {0} by a reader of the page, and more of it</p></div>"
    wrapped = [f"<body class='has-sidebar'>{article}{replies}</body>",
               f"<body><div class='content with-sidebar'>{article}</div><div class='sidebar'>Side {{0}}</div></body>",
               f"<body><div class='sidebar-layout'>{article}{replies}</div><div class='ad'>Buy {{0}}</div></body>"]
    for page in wrapped:
        assert page_texts(spark, [page.format(k) for k in range(4)]) == [f"Head {k} Text {k} of a page" for k in range(4)]


def test_text_beside_the_largest_part_is_kept(spark):
    long = "<p>Text {0} that goes on for much longer than all the rest of this page</p>"
    menu = "<div><a href='/{0}'>Next {0}</a></div><div>The same on all pages</div>"
    for page in (f"<body>{menu}<article><h1>Head {{0}}</h1><div class='entry'>{long}</div></article></body>",
                 f"<body>{menu}<div class='post'><div class='lead'>Head {{0}}</div><div class='rest'>{long}</div></div></body>"):
        assert page_texts(spark, [page.format(k) for k in range(4)]) == [
            f"Head {k} Text {k} that goes on for much longer than all the rest of this page" for k in range(4)]


def test_titles_that_repeat_or_are_links_are_kept(spark):
    text = "Text {0} of a page, and so much of it that the menu is a small part of the page beside it"
    rest = f"<div class='entry'><p>{text}</p></div>"
    menu = "<div>The same on all pages</div>"
    for page in (f"<body>{menu}<article><h1>Head</h1>{rest}</article></body>",
                 f"<body>{menu}<div class='post'><h1>Head</h1>{rest}</div></body>",
                 f"<body>{menu}<div class='post'><h2><a href='/{{0}}'>Head</a></h2>{rest}</div></body>"):
        assert page_texts(spark, [page.format(k) for k in range(4)]) == [f"Head {text.format(k)}" for k in range(4)]
    copies = ["<body><div class='a'>A short note</div><p>Text of copied pages, longer than the note above by far</p></body>"] * 4
    assert page_texts(spark, copies)[0].startswith("A short note")


PLAIN_SITE = ("<body><div class='qa'><div>Start</div><div>Our shops</div><a href='/{0}'>Next {0}</a></div><div class='qb'>Closed on "
              "Sunday</div><div class='qc'><div class='qd'>Head {0}</div><p>Text {0} that goes on, and so much of it that all "
              "other parts of the page are short beside it</p></div><div class='qe'>Write to us</div></body>")


def test_template_is_found_without_telling_names(spark):
    for k, text in enumerate(page_texts(spark, [PLAIN_SITE.format(k) for k in range(5)])):
        assert text.startswith(f"Head {k} Text {k} that") and text.endswith("beside it")


def test_template_rests_on_equal_occurrence_vectors(spark):
    pages = spark.createDataFrame([("h", PLAIN_SITE.format(k)) for k in range(5)], "host string, html string")
    tokens = page_text.page_tokens(pages, "html").persist()

    def texts(found):
        return {r["token"] for r in page_text.template_tokens(found).where("is_text AND template").collect()}

    repeated = {page_text.text_token(f"/body/{path}", text) for path, text in (
        ("div.qa/div", "Start"), ("div.qa/div", "Our shops"), ("div.qb", "Closed on Sunday"), ("div.qe", "Write to us"))}
    assert texts(tokens) == repeated
    assert texts(tokens.withColumn("times", F.pmod(F.xxhash64("token"), F.lit(1_000_003)))) == set()


def test_page_columns_may_have_any_name(spark):
    page = spark.createDataFrame([(1, "http://a/x", "<p>text", 1, 2, 3, 4)], "page_id long, url string, html string, main int, "
                                 "fixed int, host int, links int")
    found = page_text.extract_text(page).first()
    assert (found["main"], found["fixed"], found["host"], found["links"], found["text"]) == (1, 2, 3, 4, "text")
    assert page_text.extract_text(page.limit(0)).collect() == []


def test_less_than_signs_after_the_last_tag_are_text():
    # The pages are cut off on purpose.
    for page in ("if a < b then c <3", "<p>if a < b then c <3", "<p>if a < b then c <3<a href='x", "if a < b then c <3</di"):
        assert [text for _, text, _ in page_text.article_blocks(page)] == ["if a < b then c <3"]


def test_top_k_equals_full_sort(spark):
    rng = random.Random(1)
    rows = [(k, [rng.randrange(-9, 9) for _ in range(40)]) for k in range(300)] + [(k, [1] * 40) for k in range(300, 330)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    found = defaultdict(list)
    for r in nearest.top_k(frame, F.col("vec_id") % 50 == 0, 5).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    for q, vector in rows[::50]:
        scores = [(k, sum(a * b for a, b in zip(vector, v))) for k, v in rows if k != q]
        assert found[q] == sorted(scores, key=lambda x: (-x[1], x[0]))[:5]
    odd = spark.createDataFrame([(1, None), (2, [1.0, None]), (3, [float("nan")]), (4, [0.5])], "vec_id long, v array<float>")
    assert [r["vec_id"] for r in odd.where(nearest.usable(F.col("v"))).collect()] == [4]


def test_leaks_found_through_edits(spark):
    rng = random.Random(2)
    items = [sentence(rng, 30) for _ in range(3)]
    edited = items[1].split()
    del edited[20]
    edited[8] = "other"
    docs = [(0, sentence(rng, 50)), (1, f"{sentence(rng, 90)} {items[0]} tail"), (2, f"{sentence(rng, 5)} {' '.join(edited)}"),
            (3, None), (4, ""), (5, " ".join(items[2].split()[:6]))]
    leaks = contamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(
        [*enumerate(items), (7, None), (8, "tail")], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in leaks} == {(1, 0), (2, 1)}
    assert {r["doc_id"]: (r["first_word"], r["end_word"]) for r in leaks}[1] == (90, 120)


def test_edited_copies_are_found_beside_verbatim_ones(spark):
    item = sentence(random.Random(6), 30)
    edited = " ".join("other" if k in (6, 12, 18, 24) else w for k, w in enumerate(item.split()))
    docs = [(0, item), *[(k, f"{k} {edited}") for k in range(1, 4)], (9, " ".join(item.split()[:5]))]
    leaks = contamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame([(5, item)], "item_id long, text string")).collect()
    assert {r["doc_id"]: round(r["score"], 6) for r in leaks} == {0: 1.0, 1: 0.8, 2: 0.8, 3: 0.8}


def plain_score(item, passage):
    """Smith-Waterman over one pair, cell by cell."""
    last, best = [0.0] * (len(passage) + 1), 0.0
    for word in item:
        row = [0.0]
        for k, other in enumerate(passage):
            row.append(max(0.0, last[k] + (1.0 if word == other else -0.5), last[k + 1] - 0.5, row[k] - 0.5))
        last, best = row, max(best, *row)
    return best / len(item)


def test_leaks_equal_aligning_all_pairs(spark):
    rng = random.Random(8)
    phrase = sentence(rng, 12)
    items = [f"{phrase} {sentence(rng, 16)}" for _ in range(12)] + [sentence(rng, n) for n in (3, 4, 5, 9, 50)] + ["a a a a b b"]
    docs = [None, "", " ", phrase, "a a x a a y b", "A A A A B B"]
    for item in items * 3:
        edited = []
        step, kind = rng.choice([2, 3, 4, 9]), rng.choice(["change", "add", "lose"])
        for k, word in enumerate(item.split()):
            edited += {"change": ["other"], "add": [word, "other"], "lose": []}[kind] if k % step == 0 else [word]
        docs.append(f"{sentence(rng, rng.choice([0, 90]))} {' '.join(edited)} {phrase}")
    wanted = {(d, i): score for d, doc in enumerate(docs) for i, item in enumerate(items) if len(item.split()) >= 4
              and (score := plain_score(item.lower().split(), (doc or "").lower().split() or [""])) >= 0.5}
    found = contamination.find_leaks(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                                     spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]): r["score"] for r in found} == pytest.approx(wanted) and len(wanted) > 30


def test_apportionment_equals_handing_out_seats_one_by_one(spark):
    votes = {"a": 530.0, "b": 240.0, "c": 160.0, "d": 70.0, None: 70.0, "z": 0.0}
    won = dict.fromkeys(votes, 0)
    for _ in range(23):
        won[max(votes, key=lambda p: (votes[p] / (2 * won[p] + 1), [-ord(x) for x in p or "￿"]))] += 1
    rows = spark.createDataFrame([(p, v, 23) for p, v in votes.items()], "p string, v double, s int")
    assert {r["p"]: r["quota"] for r in mixing.sainte_lague(rows, [], ["p"], "v", "s").collect()} == won


def test_mix_meets_targets_and_caps(spark):
    rng = random.Random(3)
    docs = [(k, sentence(rng, rng.randrange(1, 60)), rng.choice(["a", "a", "a", "b", None]), 1.0) for k in range(400)]
    docs += [(900, None, "empty", 1.0), (901, " x ", "tiny", 1.0)]
    frame = spark.createDataFrame(docs, DOCUMENTS)
    rows = mixing.mix_sources(frame).join(frame.select("doc_id", "source"), "doc_id").toPandas()
    assert len(rows) == len(docs) and (rows["taken"] <= 3 * rows["size"]).all()
    by = rows.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "source_size": "first", "size": "sum"})
    assert abs(by["target"].sum() - rows["size"].sum()) < 1e-6 * rows["size"].sum() and (by["size"] == by["source_size"]).all()
    assert ((by["taken"] - by["target"]).abs() <= 0.05 * by["target"] + 2).all()


def test_documents_without_words_are_not_taken(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, ""), (3, None)], "doc_id long, text string")
    mix = spark.createDataFrame([(1, 2, 4), (2, 0, 0), (3, 0, 0)], "doc_id long, size long, taken long")
    assert [r["doc_id"] for r in mixing.take_mix(docs, mix).collect()] == [1, 1]


def test_shards_are_even_and_gapless(spark):
    rng = random.Random(5)
    docs = [(k, sentence(rng, rng.randrange(1, 40)), "s", 1.0) for k in range(900)] + [(2000 + k, "same text", "s", 1.0) for k in range(600)]
    frame = spark.createDataFrame(docs + [(5000, None, None, None)], DOCUMENTS).withColumns({
        "size": sharding.byte_size(F.col("text")), "sort_key": sharding.order_key(F.col("text"), F.col("doc_id"))})
    rows = sharding.assign_shards(frame, frame.select("size", "sort_key"), 8).toPandas()
    share = rows["size"].sum() / 8
    assert len(rows) == len(docs) + 1 and set(rows["shard"]) == set(range(8))
    assert (abs(rows.groupby("shard")["size"].sum() - share) < 0.15 * share).all()
    assert all(sorted(g) == list(range(len(g))) for _, g in rows.groupby("shard")["slot"])


def test_splitters_equal_sorting_all_keys(spark):
    rng = random.Random(9)
    rows = [(rng.randrange(1 << 63), rng.randrange(16, 400)) for _ in range(700)] + [(1 << 40, 50)] * 5 + [(7, 9000)]
    keys = spark.createDataFrame(rows, "sort_key long, size long").repartition(5)
    total = sum(size for _, size in rows)

    def below(key):
        return sum(size for k, size in rows if k < key), sum(k < key for k, _ in rows)

    probes = np.array(sorted(rng.sample([k for k, _ in rows], 20)))
    assert list(zip(*(c.tolist() for c in sharding.count_below(keys, probes)))) == [below(p) for p in probes.tolist()]
    goals = np.arange(1, 10) * total / 10
    possible = [below(k)[0] for k, _ in rows] + [total]
    for goal, key in zip(goals, sharding.find_splitters(keys, goals, 100).tolist()):
        assert abs(below(key)[0] - goal) <= max(100, min(abs(p - goal) for p in possible))


def test_pipeline_stages_on_few_and_no_documents(spark, tmp_path):
    rng = random.Random(6)
    text = sentence(rng, 60)
    docs = [(k, sentence(rng, 60), "en", f"s{k % 2}", 1) for k in range(20)] + [(50, text, "en", "s1", 1), (51, text, None, None, None),
                                                                             (52, None, "en", "s0", 0), (53, "12", None, "s0", 2)]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(1, docs[3][1])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame(docs, columns).write.parquet(f"{tmp_path}/documents.parquet")
    left = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert not {3, 51, 52, 53} & set(left["doc_id"]) and set(left["doc_id"]) <= {*range(20), 50} and "slot" in left
    empty = spark.createDataFrame([], columns)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0


def test_pipeline_stages_keep_columns_of_any_name(spark, tmp_path):
    rng = random.Random(7)
    own = ["score", "lang_pred", "size", "sort_key", "before", "taken", "component_id", "item_id", "held", "_at", "_row"]
    docs = spark.createDataFrame([(k, sentence(rng, 60), "en", f"s{k % 2}", 1) for k in range(20)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.withColumns({name: F.lit(f"own {name}") for name in own})
    spark.createDataFrame([(1, sentence(rng, 20))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns + (["shard", "slot"] if k == 4 else [])
        assert {tuple(r) for r in kept.select(own).collect()} == {tuple(f"own {name}" for name in own)}
