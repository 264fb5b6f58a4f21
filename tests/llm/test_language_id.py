"""Languages made up for the tests, each with syllables of its own, and their held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest

from turnstile.llm.language_id import BUCKETS, SIZES, codewords, gram_features, identify, train

RNG = random.Random(2)
COLUMNS = "doc_id long, text string, lang string, score double, readable int, place string"
SYLLABLES = {name: ["".join(RNG.choices("bcdfghklmnprstvzß", k=1) + RNG.choices("aeiouéöñ", k=1)) for _ in range(14)]
             for name in ("aa", "bb", "cc", "dd", "ee", "ff", "gg")}


def text(lang, words):
    return " ".join("".join(RNG.choices(SYLLABLES[lang], k=RNG.randint(1, 4))) for _ in range(words)).capitalize()


def table(spark, rows):
    return spark.createDataFrame([(*r, 0.5, 1, "x") for r in rows], COLUMNS)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, text(lang, RNG.randint(5, 80)), lang) for n, lang in enumerate(sorted(SYLLABLES) * 40)]
    rows += [(None, "x", "never"), (9000, None, "aa"), (9001, "123", "never"), (9002, "abc", None), rows[0], rows[0]]
    return train(table(spark, rows).repartition(3))


def test_new_texts_are_recognised_and_odd_ones_are_unknown(spark, model):
    rows = [(n, text(lang, 20), lang) for n, lang in enumerate(sorted(SYLLABLES) * 30)]
    long, odd = (5000, text("bb", 400000), "bb"), [(6000, None, None), (6001, "", None), (6002, " 12 .,!\n€", None)]
    found = {r.doc_id: r for r in identify(table(spark, [*rows, long, long, *odd, (None, text("cc", 50), "cc")]), model).collect()}
    assert sum(found[n].lang_pred == lang for n, _, lang in rows) >= 0.97 * len(rows)
    assert found[5000].lang_pred == "bb" and found[None].lang_pred == "cc"
    assert {(found[n].lang_pred, found[n].score, found[n].ambiguous) for n, *_ in odd} == {("und", 0.0, True)}
    assert all(0 <= r.score <= 1 for r in found.values()) and "never" not in model.languages


def test_a_text_in_two_languages_is_less_certain(spark, model):
    mixed = [(n, text("aa", 30) + " " + text("bb", 30), None) for n in range(20)]
    clear = [(n, text("aa", 60), None) for n in range(20)]
    mean = [np.mean([r.score for r in identify(table(spark, rows), model).collect()]) for rows in (mixed, clear)]
    assert mean[0] < mean[1] - 0.2


def test_nothing_to_learn_and_one_language(spark):
    empty = table(spark, [])
    assert train(empty) is None and identify(empty, None).count() == 0
    assert identify(table(spark, [(1, "abc", None)]), None).first().lang_pred == "und"
    one = train(table(spark, [(n, text("aa", 9), "aa") for n in range(9)]))
    assert [(r.lang_pred, r.score) for r in identify(table(spark, [(1, "abc", None)]), one).collect()] == [("aa", 1.0)]


def test_codewords_differ_in_many_bits():
    for n in (2, 3, 4, 5, 6, 30):
        code = codewords(n)
        apart = (code.shape[1] - code @ code.T) // 2
        assert apart[~np.eye(n, dtype=bool)].min() >= (1 if n == 2 else code.shape[1] // (2 if n <= 5 else 4))


def test_features_equal_counts_of_every_n_gram():
    texts = ["Ab b", "", "é1x", "aaaa " * 300000]
    found = gram_features(pa.array(texts)) ** 2
    assert found.shape == (4, BUCKETS) and np.allclose(found.sum(axis=1), [len(SIZES), 0, len(SIZES), len(SIZES)], atol=1e-2)
    assert np.allclose(np.sort(found[0, :BUCKETS // len(SIZES)])[-2:], [1 / 3, 2 / 3])
