"""A Merkle manifest: one digest for a whole dataset, and for every row the proof that the row belongs to it.

Rows are numbered within their group, and the number's base-16 digits say where
a row sits in the tree. Each digit column is grouped away in turn: 16 nodes
become one node that holds them as nested structs. This happens within blocks of
4096 nodes, which bounds the size of a nested row; the nodes of the blocks are
numbered and nested in the same way until one node is left. Exploding the
structs again, from the top, hands every row the digests beside its path.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.line_quality import remainder
from turnstile.operators.ranking import global_rank, sequence_within_groups
from turnstile.session import work_folder

FANOUT, DIGITS = 16, 3
BLOCK = FANOUT ** DIGITS
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def row_digest(fields: list[Column]) -> Column:
    """SHA-256 of a row as lower-case hex; every field enters with its length, so no two rows read alike."""
    def framed(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*[framed(x) for x in fields]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a row digest leads to, given the digests beside its path."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def _written(df: DataFrame) -> DataFrame:
    """The same rows, read from a table in the shared work folder."""
    folder = work_folder(df.sparkSession, "merkle-manifest")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes (tree, rank, node, below) nested into one row per block, in the same columns."""
    digits = [f"digit{n}" for n in range(DIGITS)]
    rows = nodes.select("tree", F.expr(f"rank div {BLOCK}").alias("rank"), "node", "below",
                        *[F.expr(f"cast(rank div {FANOUT ** n} % {FANOUT} as int)").alias(d) for n, d in enumerate(digits)])
    rows = rows.repartition("tree", "rank")  # every grouping below stays within these partitions
    while digits:
        digit, *digits = digits
        run = F.sort_array(F.collect_list(F.struct(F.col(digit).alias("digit"), "node", "below")))
        rows = rows.groupBy("tree", "rank", *digits).agg(run.alias("below"))
        # Only the last run can be short: a first run of one node means that no other is left, and the node is the root.
        first = reduce(lambda a, b: a & b, [F.col(c) == 0 for c in ["rank", *digits]])
        below = F.col("below")
        rows = rows.withColumn("node", F.when(first & (F.size(below) == 1), below[0]["node"])
                               .otherwise(F.sha2(F.array_join(below["node"], ""), 256)))
    return rows.select("tree", "rank", "node", "below")


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """Tables of blocks from the leaves up; the last has one block, and so the root, for every tree."""
    tables = []
    while True:
        tables.append(_written(_blocks(nodes)))
        if not tables[-1].agg(F.max("rank")).first()[0]:
            return tables
        nodes = tables[-1].select("tree", "rank", "node", F.col("rank").alias("below"))


def _unfold(tables: list[DataFrame], above: DataFrame, kept: list[str]) -> DataFrame:
    """One row per leaf (tree, node, below, proof and the columns `kept` of `above`).

    `above` has a tree's proof so far. Blocks find theirs by their number: a join of blocks, each once on both sides.
    """
    above = above.withColumn("rank", F.lit(0).cast("long"))
    for n, table in enumerate(reversed(tables)):
        rows = table.join(above, ["tree", "rank"])
        for _ in range(DIGITS):
            nodes = F.col("below")["node"]
            single = (F.size("below") == 1) & (nodes[0] == F.col("node"))  # the root itself, not a run of its own

            def beside(child: Column, at: Column) -> Column:
                return F.struct(child.alias("child"), F.struct(
                    F.array_join(F.slice(nodes, F.lit(1), at), "").alias("left"),
                    F.array_join(F.slice(nodes, at + 2, F.lit(FANOUT)), "").alias("right")).alias("beside"))

            rows = rows.select("tree", *kept, "proof", single.alias("single"), F.explode(F.transform("below", beside)).alias("one"))
            rows = rows.select("tree", *kept, F.col("one.child.node").alias("node"), F.col("one.child.below").alias("below"),
                               F.when(F.col("single"), F.col("proof"))
                               .otherwise(F.concat(F.array("one.beside"), F.col("proof"))).alias("proof"))
        above = rows if n == len(tables) - 1 else rows.select("tree", F.col("below").alias("rank"), "proof", *kept)
    return above


def manifest(rows: DataFrame, fields: list[str], id_col: str = "doc_id", group_col: str = "source",
             carry: dict[str, Column] | None = None) -> DataFrame:
    """The digest and proof of every row, over the columns `fields`.

    A group's rows form a tree in id order; the groups' roots, in the order of
    their names (null first, then by bytes), form the dataset's tree. Returns the
    id, leaf, subroot (the group's), root, proof and the columns `carry`, computed
    from the row. A proof lists, from the row's own run of 16 up to the root, the
    digests to the left and right of its path; `folded` turns it into a root.

    Null ids come first within their group, and rows that repeat an id are
    ordered by digest. A null group is a group of its own, and so is an empty
    name. A single row is its own root, with an empty proof. An empty table gives no
    rows. Columns that are not named are ignored.
    """
    carry = carry or {}
    leaves = _written(rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree"),
        row_digest([F.col(x) for x in fields]).alias("node"),
        F.struct(F.col(id_col).alias("id"), *[c.alias(f"carried_{n}") for n, c in carry.items()]).alias("below")))
    numbered = sequence_within_groups(leaves, ["tree"], [F.col("below.id"), F.col("node")], "rank")
    trees = _grow(numbered.withColumn("rank", F.col("rank") - 1))
    subroots = global_rank(trees[-1].select("tree", "node"), [F.col("tree")], "rank")
    dataset = _grow(subroots.select(F.lit("").alias("tree"), (F.col("rank") - 1).cast("long").alias("rank"), "node",
                                    F.col("tree").alias("below")))
    top = dataset[-1].select("tree", F.col("node").alias("root"), F.expr("cast(array() as array<struct<left string, right string>>)").alias("proof"))
    groups = _unfold(dataset, top, ["root"]).select(F.col("below").alias("tree"), "proof", "root", F.col("node").alias("subroot"))
    return _unfold(trees, groups, ["root", "subroot"]).select(
        F.col("below.id").alias(id_col), F.col("node").alias("leaf"), "subroot", "root", "proof",
        *[F.col(f"below.carried_{n}").alias(n) for n in carry])


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document checked against the manifest's root, after a fifth of them had their capitals changed."""
    lowered = [F.translate("text", UPPER, LOWER) if x == "text" else F.col(x) for x in DOCUMENT_FIELDS]
    found = manifest(spark.read.parquet(f"{folder}/documents.parquet"), list(DOCUMENT_FIELDS),
                     carry={"changed": F.when(remainder("doc_id", 5) == 0, row_digest(lowered))})
    beside = F.transform("proof", lambda x: F.concat(x["left"], x["right"]))
    checked = found.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(beside, ""), 256).alias("proof_sha256"),
                           folded(F.coalesce("changed", "leaf"), F.col("proof")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
