"""How filters interact: what each one removes, at every place and in every order.

The filters applied so far form a subset, and the subsets form a lattice: an edge
adds one filter to a subset. What an edge removes doesn't depend on the order in
which its subset was reached, so documents are counted once per edge. A forward
pass counts the orders that reach a subset, a backward pass those that leave it.
Their product is the number of orders that use an edge, which weights its
removals for the filter's Shapley value. The steps of a single order are the
edges along its path.
"""

from __future__ import annotations

import json
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.session import work_folder

SPACE = " \t\n\u000b\f\r"
EDGES = "array<struct<before int, bit int, letter string, orders long, steps array<struct<filter_order string, step int>>>>"


def lattice_edges(filters: str) -> list[dict]:
    """Every edge of the subset lattice: the filters before it, the one it adds, how many orders use it, and which."""
    n = len(filters)
    reach, leave = [1] + [0] * (2 ** n - 1), [0] * (2 ** n - 1) + [1]
    for state in range(2 ** n):
        for bit in (1 << k for k in range(n) if not state >> k & 1):
            reach[state | bit] += reach[state]
    for state in reversed(range(2 ** n)):
        for bit in (1 << k for k in range(n) if not state >> k & 1):
            leave[state] += leave[state | bit]
    edges = {(state, k): {"before": state, "bit": 1 << k, "letter": filters[k], "orders": reach[state] * leave[state | 1 << k],
                          "steps": []} for state in range(2 ** n) for k in range(n) if not state >> k & 1}
    for order in permutations(range(n)):
        state = 0
        for step, k in enumerate(order, 1):
            edges[state, k]["steps"].append({"filter_order": "".join(filters[x] for x in order), "step": step})
            state |= 1 << k
    return list(edges.values())


def audit_orders(tallies: DataFrame, filters: str) -> DataFrame:
    """Counts for every part, order of the filters (one letter each) and step.

    `tallies` has part, fails (bit k: fails filter k), docs, good and toxic, in any
    number of rows. Returns part, filter_order, step (from 1), kept (after the
    step), removed (by it), redundant (failing it, removed before), unique_fails
    (failing this filter alone), good_lost, toxic_lost, and shapley: what the
    filter removes, summed over all orders. All counts are of documents. The
    result has n! * n rows a part, so it is meant for a handful of filters.
    """
    edge = F.explode(F.from_json(F.lit(json.dumps(lattice_edges(filters))), EDGES)).alias("edge")
    before, bit, fails = F.col("edge.before"), F.col("edge.bit"), F.col("fails")
    failing, removed_before = fails.bitwiseAND(bit) != 0, fails.bitwiseAND(before) != 0
    removed = failing & ~removed_before

    def total(condition: Column, count: str = "docs") -> Column:
        return F.sum(F.when(condition, F.col(count)).otherwise(0))

    counted = tallies.groupBy("part", "fails").agg(*[F.sum(c).alias(c) for c in ("docs", "good", "toxic")]).select("*", edge)
    edges = counted.groupBy("part", "edge").agg(
        total(~failing & ~removed_before).alias("kept"), total(removed).alias("removed"),
        total(failing & removed_before).alias("redundant"), total(fails == bit).alias("unique_fails"),
        total(removed, "good").alias("good_lost"), total(removed, "toxic").alias("toxic_lost"))
    # A part has n * 2 ** (n - 1) edges, whatever the number of documents.
    shapley = F.sum(F.col("edge.orders") * F.col("removed")).over(Window.partitionBy("part", "edge.letter"))
    return edges.withColumn("shapley", shapley).select("*", F.inline("edge.steps")).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_marks(docs: DataFrame) -> DataFrame:
    """(doc_id, part, fails, digest) of every document, with the filters A to D that need nothing but its own text.

    A: under 200 words. B: fewer than half of the words are distinct. C: over 3% of
    the characters are A-Z. D: holds any of #$%&*|. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE))
    read = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"),
                       F.when(trimmed != "", F.split(trimmed, f"[{SPACE}]+")).otherwise(F.array().cast("array<string>")).alias("words"))
    capitals = F.octet_length(F.regexp_replace("text", "[^A-Z]+", ""))
    fails = [F.size("words") < 200, F.size(F.array_distinct("words")) * 100 < F.size("words") * 50,
             capitals.cast("long") * 100 > F.char_length("text") * 3, F.col("text").rlike("[#$%&*|]")]
    bits = sum((F.when(failed, 1 << k).otherwise(0) for k, failed in enumerate(fails)), F.lit(0))
    return read.select("doc_id", "part", bits.alias("fails"), F.unhex(F.sha2("text", 256)).alias("digest"))


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of the filters of `text_marks` and of E, which removes texts that a smaller doc_id has as well.

    `docs` needs doc_id, text and lang, which names the part (null: an empty
    string); `labels` needs doc_id, quality and toxic. A document is good or toxic if
    any of its labels says 1. Rows that repeat an id count each, and are no copies
    of one another. A row without an id has no labels and passes E. An empty table
    gives no rows. Other columns are ignored.
    """
    spark, folder = docs.sparkSession, work_folder(docs.sparkSession, "filter-audit")
    text_marks(docs).write.parquet(folder)  # texts are read once; from here on rows are small
    marks = spark.read.schema("doc_id long, part string, fails int, digest binary").parquet(folder)
    rows = marks.groupBy("doc_id", "part", "fails", "digest").agg(F.count(F.lit(1)).alias("docs"))
    known, unknown = rows.where("doc_id is not null"), rows.where("doc_id is null")
    firsts = marks.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marked = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = known.join(marked, "doc_id", "left").join(firsts, ["digest", "doc_id"], "left") \
        .withColumn("fails", F.col("fails") + F.when(F.col("first"), 0).otherwise(1 << 4))
    tallied = judged.unionByName(unknown, allowMissingColumns=True)
    return audit_orders(tallied.select("part", "fails", "docs", *[F.when(F.col(c), F.col("docs")).otherwise(0).alias(c)
                                                                  for c in ("good", "toxic")]), "ABCDE")


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Five corpus filters in all 120 orders, for every language."""
    return audit_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
