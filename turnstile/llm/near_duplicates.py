"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

1. Every text becomes its set of word shingles, and the set a signature of
   `coordinates` MinHash values. Equal sets are one entry from here on, so
   exact copies cost nothing further.
2. Each entry is posted under every (coordinate, value) pair. Pairs that only
   one entry has can't collide and are dropped. Two entries that agree on at
   least `matches` coordinates also share one of each other's rarest
   `coordinates - matches + 1` pairs, so only these (the prefix) are merged;
   the longer posting lists are skipped and looked at for candidates alone.
3. In each posting list all entries are first held against one of them, the
   leader: the one whose coordinates have the most company over all lists, which
   is the text that a family of edited copies comes from, or the nearest to it. Links that pass are joined into components. Then only entries
   outside a list's largest component are held against the rest of the list, and
   only where their sketches allow it. A sketch has one bit per shingle hash, set
   if an odd number of shingles fall on it. Two sketches never differ in more
   bits than their sets do in shingles, so this drops no true link.
4. A candidate pair that collides often enough is confirmed on its full
   shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.frequent_keys import join_frequent
from turnstile.llm.words import mix, shingle_sets, slices, text_bytes, word_hashes
from turnstile.operators.components import connected_components
from turnstile.session import reliable_checkpoint


SKETCH_WORDS = 16


def _sketches(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per set, 64 * SKETCH_WORDS bits that say whether an odd number of its hashes fall on them."""
    texts = len(bounds) - 1
    bit = np.repeat(np.arange(texts), np.diff(bounds)) * (64 * SKETCH_WORDS) + (mix(found) % np.uint64(64 * SKETCH_WORDS)).astype(np.int64)
    odd = np.bincount(bit, minlength=texts * 64 * SKETCH_WORDS).astype(np.uint8) & 1
    return np.packbits(odd, bitorder="little").view("<i8")


def _shingles(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for part in slices(batch, "text"):
            yield part, *shingle_sets(*word_hashes(*text_bytes(part.column("text"))), size)


def _set_ids(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit id per shingle set, from its size and the sum of its mixed hashes."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found + np.uint64(1)))])
    return mix((total[bounds[1:]] - total[bounds[:-1]]) ^ np.diff(bounds).astype(np.uint64)).view(np.int64)


def signatures(docs: DataFrame, id_col: str, text_col: str, shingle: int, coordinates: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, postings, sketch): postings holds one hash per (coordinate, MinHash value)."""
    salts = mix(np.arange(1, 2 * coordinates + 1, dtype=np.uint64))
    flips, factors = salts[:coordinates], salts[coordinates:] | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found, bounds in _shingles(batches, shingle):
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            values = np.zeros((len(full), coordinates), np.uint64)
            step = max(1, len(full) * 65536 // max(len(found), 1))  # documents at a time, to stay in the cache
            for a in range(0, len(full), step):
                some = full[a:a + step]
                low, high = bounds[some[0]], bounds[some[-1] + 1]
                for k in range(coordinates):
                    values[a:a + step, k] = np.minimum.reduceat((found[low:high] ^ flips[k]) * factors[k],
                                                                bounds[some] - low)
            posts = mix(values + np.arange(coordinates, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            ends = np.concatenate([[0], np.cumsum((sizes > 0) * coordinates)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(sizes.astype(np.int64)), pa.array(_set_ids(found, bounds)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(posts.view(np.int64).ravel())),
                pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * SKETCH_WORDS),
                                         pa.array(_sketches(found, bounds)))],
                ["doc_id", "n_shingles", "set_id", "postings", "sketch"])

    picked = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return picked.mapInArrow(sign, "doc_id long, n_shingles long, set_id long, postings array<long>, sketch array<long>")


def _confirm(pairs: DataFrame, shared: DataFrame, texts: DataFrame, shingle: int, matches: int,
             percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose signatures collide often enough and whose full sets are similar enough."""
    left = shared.select(F.col("set_id").alias("a"), F.col("keys").alias("_ka"))
    right = shared.select(F.col("set_id").alias("b"), F.col("keys").alias("_kb"))
    likely = reliable_checkpoint(
        pairs.join(left, "a").join(right, "b")
        .where(F.size(F.array_intersect("_ka", "_kb")) >= matches).select("a", "b"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found, bounds in _shingles(batches, shingle):
            yield pa.RecordBatch.from_arrays([
                pa.array(_set_ids(found, bounds)),
                pa.LargeBinaryArray.from_buffers(pa.large_binary(), part.num_rows, [
                    None, pa.py_buffer((bounds * 8).astype(np.int64)), pa.py_buffer(found)]).cast(pa.binary())],
                ["set_id", "members"])

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("_ma"), batch.column("_mb")):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = len(a) + len(b) - len(np.union1d(a, b))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    wanted = likely.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    members = texts.join(wanted.join(shared.select("set_id", "doc_id"), "set_id").select("doc_id").distinct(), "doc_id") \
        .select("text").mapInArrow(sets, "set_id long, members binary") \
        .join(wanted, "set_id", "left_semi").dropDuplicates(["set_id"])
    members = reliable_checkpoint(members)
    return reliable_checkpoint(
        likely.join(members.select(F.col("set_id").alias("a"), F.col("members").alias("_ma")), "a")
        .join(members.select(F.col("set_id").alias("b"), F.col("members").alias("_mb")), "b")
        .mapInArrow(similar, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85,
                    shingle: int = 5, coordinates: int = 64, matches: int = 42) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least `percent` / 100.

    Returns one row per input row: doc_id, n_shingles (size of its set),
    component_id (smallest doc_id linked to it directly or through others,
    itself included) and kept (doc_id = component_id). With the defaults, two
    texts exactly at the threshold agree on fewer than `matches` of the 64
    coordinates about once in 30,000 pairs; more similar ones practically never.

    A null or blank text has an empty set and links with nothing. A text with
    fewer than `shingle` words has one shingle, its whole sequence. A row
    without an id is linked with nothing, has a null component_id and is kept.
    Rows that repeat an id with the same text are all kept or all dropped. Other
    input columns are ignored.
    """
    signed = reliable_checkpoint(signatures(docs, id_col, text_col, shingle, coordinates))
    full = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    entries = full.groupBy("set_id").agg(F.first("postings").alias("postings"))
    posted = entries.select("set_id", F.explode("postings").alias("key"))
    counts = posted.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = posted.join(counts, "key").groupBy("set_id") \
        .agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("posts")).where(F.size("posts") >= matches) \
        .join(full.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), "set_id")
    company = F.aggregate("posts.n", F.lit(0).cast("long"), lambda total, n: total + n)
    shared = reliable_checkpoint(shared.select("set_id", "doc_id", F.col("posts.key").alias("keys"), company.alias("company")))
    prefix = shared.select("set_id", "company", F.explode(F.slice("keys", F.lit(1), F.size("keys") - matches + 1)).alias("key"))
    prefix = reliable_checkpoint(prefix)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    leaders = prefix.groupBy("key").agg(F.max(F.struct("company", "set_id")).alias("top"), F.count(F.lit(1)).alias("n")) \
        .where("n > 1").select("key", F.col("top.set_id").alias("a"))
    led = prefix.join(leaders, "key").where(F.col("a") != F.col("set_id")) \
        .select("a", F.col("set_id").alias("b")).distinct()
    links = _confirm(led, shared, texts, shingle, matches, percent)

    sketches = full.join(shared.select("set_id", "doc_id"), ["set_id", "doc_id"], "left_semi").select("set_id", "n_shingles", "sketch") \
        .dropDuplicates(["set_id"])
    rest = _across_components(prefix, connected_components(links, "a", "b"), sketches, percent).join(
        led.select("a", "b"), ["a", "b"], "left_anti")
    links = links.unionByName(_confirm(rest, shared, texts, shingle, matches, percent))

    groups = connected_components(links, "a", "b").select(F.col("node").alias("set_id"), F.col("component"))
    sets = reliable_checkpoint(
        full.groupBy("set_id").agg(F.min("doc_id").alias("first")).join(groups, "set_id", "left")
        .select("set_id", "first", F.coalesce("component", "set_id").alias("component")))
    labels = sets.groupBy("component").agg(F.min("first").alias("component_id"))
    labelled = join_frequent(sets, labels, "component", "set_id").select("set_id", "component_id")
    alone = F.col("n_shingles") == 0
    rows = signed.select("doc_id", "n_shingles", F.when(~alone, F.col("set_id")).alias("set_id"))
    return join_frequent(rows, labelled, "set_id", "doc_id", "left") \
        .select("doc_id", "n_shingles", _own(alone).alias("component_id"),
                F.col("doc_id").eqNullSafe(_own(alone)).alias("kept"))


def _own(alone: Column) -> Column:
    """A document without shingles or id is its own component."""
    return F.when(alone | F.col("doc_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))


def _across_components(prefix: DataFrame, components: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs (a < b) of entries in one posting list but in different components, unless their sketches differ too much."""
    placed = prefix.join(components.withColumnRenamed("node", "set_id"), "set_id", "left") \
        .select("key", "set_id", F.coalesce("component", "set_id").alias("component"))
    sizes = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("key").agg(F.max(F.struct("n", "component")).alias("top"), F.count(F.lit(1)).alias("parts")) \
        .where("parts > 1").select("key", F.col("top.component").alias("main"))
    mixed = reliable_checkpoint(placed.join(largest, "key").join(sketches, "set_id"))
    outside = mixed.where("component != main").select(
        "key", F.col("set_id").alias("x"), F.col("component").alias("cx"), F.col("n_shingles").alias("nx"),
        F.col("sketch").alias("sx"))
    bits = sum((F.bit_count(F.col("sx")[i].bitwiseXOR(F.col("sketch")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    # At a similarity of p, the sets differ in at most (1 - p) / (1 + p) of their sizes' sum.
    near = bits * (100 + percent) <= (F.col("nx") + F.col("n_shingles")) * (100 - percent)
    apart = (F.col("component") != F.col("cx")) & ((F.col("component") == F.col("main")) | (F.col("x") < F.col("set_id")))
    return outside.join(mixed.withColumnRenamed("key", "_key"), (F.col("key") == F.col("_key")) & apart & near) \
        .select(F.least("x", "set_id").alias("a"), F.greatest("x", "set_id").alias("b")).distinct()


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """The rows of `docs` that are the kept one of their group, with all their columns.

    Of rows that repeat an id and text one stays. Rows without an id all stay.
    """
    kept = near_duplicates(docs, id_col, text_col, **options).where(F.col("kept") & F.col("doc_id").isNotNull()) \
        .select("doc_id").distinct()
    digest = max(docs.columns, key=len) + "_digest"  # longer than any column, so it clashes with none
    once = docs.join(kept, docs[id_col] == kept["doc_id"], "left_semi") \
        .withColumn(digest, F.xxhash64(text_col)).dropDuplicates([id_col, digest]).drop(digest)
    return once.unionByName(docs.where(F.col(id_col).isNull()))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the group of near duplicates each belongs to."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
