"""Fingerprints of texts made up for these tests."""

import random

import pytest

from segmint.llm.fingerprints import fingerprint, lexicon, likeness

DRAW = random.Random(8)
WORDS = ["".join(DRAW.choices("abcdefghijklmnop", k=6)) for _ in range(3000)]


def near(spark, rows, **band):
    """Likeness of the texts ``a`` and ``b`` of each row, by its id."""
    docs = spark.createDataFrame(rows, "doc_id long, a string, b string, fingerprint string, _terms string")
    corpus = docs.selectExpr("a AS text").union(docs.selectExpr("b AS text"))
    words = lexicon(corpus, **band)
    found = fingerprint(fingerprint(docs, words, "a", "one"), words, "b", "other")
    return {r[0]: (r[1], r[2], r[3]) for r in found.select("doc_id", likeness("one", "other"), "one", "other").collect()}


@pytest.mark.parametrize("n", [12, 300, 5000])
def test_likeness_follows_shared_terms(spark, n):
    rows, shares = [], {}
    for i in range(40):
        text = DRAW.choices(WORDS, k=n)
        other = text[: n * 2 // 3] + DRAW.choices(WORDS, k=n // 3)
        shares[i] = len({*text} & {*other}) / len({*text} | {*other})
        rows.append((i, " ".join(text), "\n".join(other), "x", "y"))
    found = near(spark, rows, most=1.0)
    assert abs(sum(v[0] for v in found.values()) - sum(shares.values())) / 40 < 0.1


def test_common_and_rare_terms_do_not_count(spark):
    shared = [" ".join(WORDS[i * 20 : i * 20 + 20]) for i in range(10)]
    rows = [(i, f"the {shared[i % 10]}", f"of typo{i} {shared[i % 10]}", None, None) for i in range(200)]
    assert {v[0] for v in near(spark, rows, least=0.01, most=0.2).values()} == {1.0}


def test_odd_texts(spark):
    rows = [(0, None, "", None, None), (1, "one", "one ", None, None), (2, "one", None, None, None), (3, "one", "two", None, None), (4, " \n", "\t", None, None)]
    found = near(spark, rows)
    assert [found[i][0] for i in range(5)] == [1.0, 1.0, 0.0, 0.0, 1.0]
    assert set(found[0][1]) == {None}
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert fingerprint(empty, lexicon(empty)).count() == 0
