"""Spelling variants against a comparison of all words; the words are made up for the tests."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rivulet.llm.spelling import near_words, variants, word_runs


def one_apart(a, b):
    """Whether one letter inserted, deleted or replaced makes ``a`` into ``b``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    head = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[head + (len(a) >= len(b)):] == b[head + (len(b) >= len(a)):]


@pytest.fixture(scope="module")
def words():
    rng = random.Random(4)
    found = {"".join(rng.choice("abcé") for _ in range(rng.randrange(1, 9))) for _ in range(700)}
    return sorted(found | {"x" * 5000, "x" * 4999, "x" * 4000 + "y" + "x" * 999, "ÿ", "a", "𝒳bcabc"})


@pytest.mark.parametrize("block", [20, 2048])
def test_near_words_against_all_pairs(spark, words, block):
    vocabulary = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    got = sorted(map(tuple, near_words(vocabulary, block).collect()))
    assert got == sorted((a, b, j) for a in words if len(a) > 1 for j, b in enumerate(words) if len(b) > 1 and one_apart(a, b))


def test_forms_and_roots(spark):
    counts = {"receive": 2000, "recieve": 1, "receeve": 60, "receeva": 9, "reveeva": 1, "receives": 2000, "zreceive": 5, "colour": 9, "color": 400}
    rows = [(w, "en") for w, n in counts.items() for _ in range(n)] + [(None, "en"), ("", "en")]
    got = {r.word: r for r in variants(spark.createDataFrame(rows, "word string, n string"), 6, 5, 5).collect()}
    assert set(got) == {w for w, n in counts.items() if n >= 5 and len(w) >= 6}
    assert (got["receeva"].form, got["receeva"].root, got["receeva"].form_n) == ("receeve", "receive", 60)
    assert (got["receive"].form, got["receive"].root, got["receive"].n_near) == (None, "receive", 3)
    assert (got["colour"].form, got["colour"].root, got["colour"].n_near, got["colour"].n) == (None, "colour", 0, 9)
    assert variants(spark.createDataFrame([], "word string")).count() == 0


def test_runs_of_letters(spark):
    rows = spark.createDataFrame([(1, "Él said: DON'T-stop, 3rd Æon Ωmega"), (2, None), (3, ""), (4, "a" * 100_000)], "id int, text string")
    got = {r.id: Counter(r.runs) for r in rows.select("id", word_runs(F.col("text")).alias("runs")).collect()}
    assert got == {1: Counter(["Él", "said", "don", "t", "stop", "rd", "Æon", "mega"]), 2: Counter(), 3: Counter(), 4: Counter(["a" * 100_000])}
