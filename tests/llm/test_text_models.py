"""Language, toxicity and token counts on small invented texts and on held-out documents."""

import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoppulse.llm import language, token_counts, toxicity
from shoppulse.llm.queries import document_languages, document_toxicity


@pytest.fixture(scope="module")
def model(spark):
    rows = [(k, text, lang) for k, (text, lang) in enumerate([
        ("the weather is nice and the children are playing with the other dog", "en"),
        ("what they thought about this thing was not clear when we left the house", "en"),
        ("das Wetter ist schön und die Kinder spielen mit dem anderen Hund", "de"),
        ("was sie über diese Sache dachten war nicht klar als wir das Haus verließen", "de"),
        ("погода хорошая и дети играют с другой собакой", "ru"), (None, "en"), ("no label here", None)])]
    return language.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_odd_texts_have_a_defined_language(spark, model):
    texts = [None, "", "12 34 !?", "the children with the dog", "die Kinder und der Hund", "собакой играют", "漢字"]
    rows = spark.createDataFrame([(k, t, 0.5) for k, t in enumerate(texts)], "doc_id long, text string, score double")
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify_languages(rows, model).collect()}
    assert [found[k][0] for k in range(6)] == ["und", "und", "und", "en", "de", "ru"]
    assert found[0][1] == 0 and found[3][1] == 1 and found[6][1] == 0


def test_spans_of_a_mixed_text(spark, model):
    english, german = "the children are playing with the dog when the weather is nice ", "und die Kinder spielen mit dem Hund"
    rows = spark.createDataFrame([(1, english + german)], "doc_id long, text string")
    spans = [(r["lang"], r["start"], r["end"]) for r in language.language_spans(rows, model).collect()]
    assert [s[0] for s in spans] == ["en", "de"]
    assert abs(spans[1][1] - len(english)) <= 4 and spans[1][2] == len(english + german)


def test_viterbi_equals_trying_every_path():
    scores = -np.random.default_rng(3).integers(0, 9, (7, 3)).astype(np.float32)
    paths = np.stack(np.meshgrid(*[range(3)] * 7, indexing="ij"), -1).reshape(-1, 7)
    value = scores[np.arange(7), paths].sum(1) - 4 * (np.diff(paths, axis=1) != 0).sum(1)
    found = language.viterbi(scores, np.array([7]), 4.0)
    assert scores[np.arange(7), found].sum() - 4 * (np.diff(found) != 0).sum() == value.max()


def test_held_out_languages_and_toxicity(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    right = (document_languages(spark, folder).where("held_out").join(documents, "doc_id")
             .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0])
    assert right > 0.97
    scores = document_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    by = {r["toxic"]: r["hit"] for r in scores.groupBy("toxic").agg(F.avg("predicted").alias("hit")).collect()}
    assert by[1] > 0.6 and by[0] < 0.1


def test_insults_with_added_letters_are_caught():
    # The sentences are made up for the test.
    clean = ["you know the garden is green", "you walk along the river", "you read a long book", "you hear music at night"]
    bags = [(toxicity.text_words(f"{c} number{k}"), 0) for k, c in enumerate(clean * 6)]
    bags += [(toxicity.text_words(f"{c} blockhead"), 1) for c in clean * 4]
    fitted = toxicity.train(bags)
    odd = ["blockhead", "blo-ckhead", "blockheaad", "garden", "river", "", "1234"]
    scores = fitted.probability(fitted.word_margins(odd).astype(float))
    assert (scores[:3] >= 0.5).all() and (scores[3:] < 0.5).all()
    assert toxicity.text_words("b l o c k head") >= {"block", "head"}


def test_insults_late_in_long_words_are_learned():
    # The words are made up for the test.
    starts = ["gardeningtools", "riverboattrips", "musicfestivals", "bookshopowners", "mountainhikers", "weatherreports"]
    bags = [({"you", "are", f"{s}{end}"}, 0) for s in starts for end in ("today", "again", "")]
    bags += [({"you", "are", f"{s}blockhead"}, 1) for s in starts for _ in range(3)]
    fitted = toxicity.train(bags)
    scores = fitted.probability(fitted.word_margins(["blockhead", "trainstationblockhead", *starts, "you"]).astype(float))
    assert (scores[:2] >= 0.5).all() and (scores[2:] < 0.5).all()


def test_likeness_equals_comparing_all_subsequences():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcd", k=rng.randrange(3, toxicity.WINDOW + 1))) for _ in range(30)]

    def plain(a, b):
        return sum(toxicity.DECAY ** (x[2] - x[0] + y[2] - y[0]) for x in combinations(range(len(a)), 3)
                   for y in combinations(range(len(b)), 3) if all(a[i] == b[j] for i, j in zip(x, y)))

    def norm(a):  # of a word of so many different letters
        return plain(range(len(a)), range(len(a))) ** 0.5

    codes, lengths, _ = toxicity.windows(words)
    found = toxicity.likeness(codes, lengths, toxicity.triple_weights(codes, lengths).T.copy())
    want = [[plain(a, b) / norm(a) / norm(b) for b in words] for a in words]
    assert np.allclose(found, want, atol=1e-4)


def test_insults_in_other_alphabets_are_told_from_clean_words():
    # The sentences are made up for the test.
    clean = ["погода сегодня хорошая", "дети играют в саду", "книга лежит на столе", "музыка звучит вечером"]
    bags = [(toxicity.text_words(f"{c} слово{k}"), 0) for k, c in enumerate(clean * 6)]
    bags += [(toxicity.text_words(f"{c} болван"), 1) for c in clean * 4]
    fitted = toxicity.train(bags)
    scores = fitted.probability(fitted.word_margins(["болван", "бол-ван", "Болваны", "погода", "играют", "вечером", "столе"]).astype(float))
    assert (scores[:3] >= 0.5).all() and (scores[3:] < 0.5).all()


def test_token_counts_equal_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    texts = [None, "", " ", "it's 'S don’t  x\n\n y", "a<|endoftext|>b", "日本語 text", "x\x85y\x1fz ² ½ ª", "ab" * 30000]
    rows = spark.createDataFrame(list(enumerate(texts * 2)), "doc_id long, text string")
    for r in token_counts.count_tokens(rows, path).collect():
        assert r["n_tokens"] == len(plain.encode(r["text"] or "", add_special_tokens=False).ids)
        assert r["n_bytes"] == len((r["text"] or "").encode()) and r["over_limit"] == (r["n_tokens"] > 512)


def test_viterbi_tells_many_languages_apart():
    scores = np.zeros((2, 300), dtype=np.float32)
    scores[0, 299] = scores[1, 130] = 9
    assert language.viterbi(scores, np.array([1, 1]), 4.0).tolist() == [299, 130]
