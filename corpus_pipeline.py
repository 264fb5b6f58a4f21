"""From raw documents to packed training sequences, in four stages.

Each stage takes the documents the one before it kept and is written out before
the next begins, so an executor lost in one stage repeats no work of another.

Null and empty texts, repeated rows, null ids and further columns pass through as the
stages' operators describe; an empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from turnstile.llm.decontamination import drop_leaks
from turnstile.llm.line_quality import keep_quality, train
from turnstile.llm.near_duplicates import drop_near_duplicates
from turnstile.llm.packing import pack
from turnstile.session import work_folder


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labels table rejects."""
    return keep_quality(docs, train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, which are at least 80% alike.

    Two texts exactly at that threshold agree on fewer than 37 of the 64 coordinates about once in 70,000 pairs.
    """
    return drop_near_duplicates(docs, percent=80, matches=37)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [("quality", quality), ("near duplicates", near_duplicates), ("decontamination", decontamination),
          ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), work_folder(spark, "corpus-pipeline")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
