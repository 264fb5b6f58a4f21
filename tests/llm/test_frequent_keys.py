"""Joins in which one key, or no key at all, holds most of the rows."""

from collections import Counter

from pyspark.sql import functions as F

from turnstile.llm.frequent_keys import join_frequent


def test_frequent_and_missing_keys_are_spread_and_nothing_is_lost(spark):
    rows = spark.range(9000).select("id", F.expr("CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 3 = 1 THEN NULL ELSE concat('k', id) END").alias("key"))
    table = rows.where("key IS NOT NULL AND (id % 2 = 0 OR key = 'hot')").select("key").distinct().withColumn("size", F.length("key"))
    plain = rows.join(table, "key", "left").select("id", "key", "size")
    for how in ("left", "inner"):
        found = join_frequent(rows, table, "key", "id", how).select("id", "key", "size")
        want = plain if how == "left" else plain.where("size IS NOT NULL")
        assert Counter(map(tuple, found.collect())) == Counter(map(tuple, want.collect()))
    assert join_frequent(rows.limit(0), table, "key", "id").count() == 0


def test_binary_keys(spark):
    rows = spark.range(100).select("id", F.expr("CAST(CAST(id % 20 AS STRING) AS BINARY)").alias("key"))
    table = rows.select("key").distinct().withColumn("n", F.lit(1))
    assert join_frequent(rows, table, "key", "id").count() == 100
