"""Weighted rendezvous hashing of records onto shards.

Every (record key, shard) pair has a pseudo-random draw of its own, and a record
goes to the shard with the best draw. A new shard therefore takes over only the
records it wins; no record moves between the old ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators.ranking import sequence_within_groups

_DRAWS = 1 << 52


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The shard (0 to len(weights) - 1) of each key; a shard's share of the keys is in proportion to its weight."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    shards = F.array(*[F.struct(F.lit(float(w)).alias("weight"), F.lit(i).alias("shard"))
                       for i, w in enumerate(weights)])

    def draw(shard: Column) -> Column:
        uniform = (F.pmod(F.xxhash64(key, shard["shard"]), F.lit(_DRAWS)) + F.lit(0.5)) / F.lit(float(_DRAWS))
        return F.struct((-shard["weight"] / F.log(uniform)).alias("score"), shard["shard"].alias("shard"))

    return F.array_max(F.transform(shards, draw))["shard"]


def assign_shards(docs: DataFrame, weights: list[float], grown_weights: list[float], id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot, grown_shard) for every row of `docs`.

    size is the text's UTF-8 length plus 16 bytes for the record's header, slot
    numbers the records of a shard from 0 in id order, and grown_shard is the
    shard under `grown_weights`. Only the id decides the shard, so rows that
    repeat an id stay together. A row without an id is placed by its text; a
    null text counts as empty. Other input columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.coalesce(F.col(id_col).cast("long"), F.xxhash64(text))
    placed = docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), rendezvous_shard(key, weights).alias("shard"),
        rendezvous_shard(key, grown_weights).alias("grown_shard"))
    numbered = sequence_within_groups(placed, ["shard"], [F.col("doc_id"), F.col("text_crc32")], "slot")
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") - 1).cast("long").alias("slot"),
                           "grown_shard")


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """All documents over equal shards by the key law, with the shard each would have if there were one more."""
    return assign_shards(spark.read.parquet(f"{folder}/documents.parquet"), [1.0] * shards, [1.0] * (shards + 1)) \
        .withColumn("law", F.lit("key"))
