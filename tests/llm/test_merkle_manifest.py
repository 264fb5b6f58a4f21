"""The manifest against a tree built row by row; all rows are made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from turnstile.llm import merkle_manifest as mm

RNG = random.Random(3)
COLUMNS = "doc_id long, source string, text string, node string, tree string, rank int, root string"
FIELDS = ["doc_id", "source", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def tree(nodes):
    """(root, for every node the digests beside its path), one run of 16 after another."""
    proofs, held = [[] for _ in nodes], [[n] for n in range(len(nodes))]
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), 16):
            run = nodes[at:at + 16]
            for n in range(len(run)):
                for i in held[at + n]:
                    proofs[i].append(("".join(run[:n]), "".join(run[n + 1:])))
            above.append(sha("".join(run)))
        held = [sum(held[at:at + 16], []) for at in range(0, len(nodes), 16)]
        nodes = above
    return nodes[0], proofs


def expected(rows):
    names = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r[0] is not None, r[0] or 0, leaf(r)) for r in rows if r[1] == name) for name in names]
    trees = [tree([x[2] for x in group]) for group in groups]
    root, tops = tree([t[0] for t in trees])
    return [(i if known else None, digest, trees[n][0], root, below + tops[n])
            for n, group in enumerate(groups) for (known, i, digest), below in zip(group, trees[n][1])]


def built(spark, rows, **more):
    docs = spark.createDataFrame([(*r, "x", "y", 1, "z") for r in rows], COLUMNS).repartition(3)
    return mm.manifest(docs, FIELDS, **more)


def same(found, rows):
    got = [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(x) for x in r.proof]) for r in found]
    return sorted(got, key=repr) == sorted(expected(rows), key=repr)


ODD = [(1, None, None), (2, "", ""), (None, "b", "no id"), (None, "b", "no id"), (7, "b", "twice"), (7, "b", "twice"),
       (7, "b", "other text"), (9, "é", "ÀB ß\n漢"), (10, "Z", "x" * 300000), (11, "a", "1:a"), (12, "=", "-")]


@pytest.mark.parametrize("digits", [1, 3])
def test_manifest_equals_a_tree_built_row_by_row(spark, monkeypatch, digits):
    monkeypatch.setattr(mm, "DIGITS", digits)
    monkeypatch.setattr(mm, "BLOCK", 16 ** digits)  # blocks of one run, so that blocks of blocks are needed
    rows = ODD + [(n, "hot", f"text {n}") for n in RNG.sample(range(10 ** 9), 700)]
    rows += [(n, f"g{size}", "same") for size in (15, 16, 17, 256, 257) for n in range(size)]
    assert same(built(spark, rows).collect(), rows)


def test_one_row_is_its_own_root_and_no_rows_give_none(spark):
    one = built(spark, [(5, "a", "alone")]).collect()
    assert same(one, [(5, "a", "alone")]) and one[0].leaf == one[0].root and one[0].proof == []
    assert built(spark, []).count() == 0


def test_only_changed_rows_fail(spark):
    rows = [(n, f"s{n % 3}", f"Text {n}" if n % 2 else "small") for n in range(60)]
    found = built(spark, rows, carry={"changed": mm.row_digest([F.col("doc_id"), F.col("source"), F.lower("text")])})
    right = found.select("doc_id", (mm.folded(F.col("changed"), F.col("proof")) == F.col("root")).alias("same"))
    assert {r.doc_id: r.same for r in right.collect()} == {n: n % 2 == 0 for n, *_ in rows}
