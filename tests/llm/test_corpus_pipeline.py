"""The pipeline's stages, one after another and each on odd rows; all texts are made up for the tests."""

import os
import random

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer folder")
# Columns of the operators' own results, to see that they don't clash.
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double, set_id long, component_id string, item_id int, kept boolean"
RNG = random.Random(5)
WORDS = ["".join(RNG.choices("abcdefghijklmnop", k=RNG.randint(2, 8))) for _ in range(600)]


def good():
    return " ".join(" ".join(RNG.choices(WORDS, k=12)).capitalize() + "." for _ in range(8))


def bad():
    return " | ".join(RNG.choices(WORDS, k=30)) + "\n" + " ".join([RNG.choice(WORDS)] * 20)


def table(spark, rows):
    return spark.createDataFrame([(i, text, None, "x", None, 0.5, 1, "y", 2, None) for i, text in rows], COLUMNS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    item = " ".join(RNG.choices(WORDS, k=30))
    texts = [good() for _ in range(60)]
    copies, leaks = [texts[0], texts[0] + " End"], [f"{texts[1][:200]} {item}. {good()}"]
    rows = list(enumerate(texts + copies + leaks + [bad() for _ in range(60)]))
    table(spark, rows + [(None, good()), (500, None), (501, "")]).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i < 63), 0) for i, _ in rows] + [(None, 1, None), (7, None, None)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None), (None, "x")], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        left.append({r.doc_id for r in docs.collect()} - {500, 501})
    clean = set(range(60)) | {None}
    assert left == [clean | {60, 61, 62}, clean | {62}, clean]
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert packed - {500, 501} == clean


def test_documents_that_are_four_fifths_alike_are_near_duplicates(spark, folder):
    words = [f"w{n}" for n in range(104)]  # 100 runs of five words; the longer copy has 21 more
    copy = words + [f"x{n}" for n in range(21)]
    docs = table(spark, [(1, " ".join(words)), (2, " ".join(copy))])
    assert [r.doc_id for r in corpus_pipeline.near_duplicates(spark, docs, folder).collect()] == [1]


def test_every_stage_takes_an_empty_table(spark, folder):
    docs = table(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
