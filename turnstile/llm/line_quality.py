"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its features describe the line and the lines before
and after it; transition weights tie neighbouring labels together. The forward
and backward passes give each line's probability of being good, and a document's
score is their mean, weighted by line length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.words import find_words, mix, slices, text_bytes

TRAINING_DOCUMENTS = 6000
TRAINING_LINES = 64
FEATURES = 14


def _share(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags)])
    return (total[ends] - total[starts]) / np.maximum(size, 1)


def line_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, lengths in bytes, bounds of each text's lines); a text without line breaks, or empty, is one line."""
    data, offsets = text_bytes(column)
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.sort(np.concatenate([offsets[:-1], breaks[np.searchsorted(offsets, breaks, "right") - 1
                                                          == np.searchsorted(offsets, breaks - 1, "right") - 1]]), kind="stable")
    bounds = np.searchsorted(starts, offsets)
    empty = np.flatnonzero(np.diff(offsets) == 0)
    if len(empty):  # empty texts start where the next one does: count every text's own lines instead
        owner = np.searchsorted(offsets, breaks - 1, "right") - 1
        inner = breaks < offsets[owner + 1]
        bounds = np.concatenate([[0], np.cumsum(1 + np.bincount(owner[inner], minlength=len(column)))])
    ends = np.append(starts[1:], len(data))
    size = ends - starts
    words = find_words(data, offsets)
    first, last = np.searchsorted(words.begin, starts), np.searchsorted(words.begin, ends)
    count, width = last - first, words.end - words.begin
    repeats = np.zeros(len(width), bool)
    repeats[1:] = words.hashes[1:] == words.hashes[:-1]
    tail = data[np.maximum(words.end - 1, 0)] if len(width) else np.zeros(0, np.uint8)
    head = data[words.begin] if len(width) else np.zeros(0, np.uint8)
    symbol = np.isin(data, np.frombuffer(b"#$%&*+<=>@\\^_`{}~|/[]", np.uint8))
    letter = ((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 128)
    out = np.column_stack([
        np.ones(len(size)), np.log1p(size) / 5, np.log1p(count) / 4,
        _share(symbol, starts, ends, size) * 5, _share(data == 124, starts, ends, size) * 10,
        _share(letter, starts, ends, size), _share((data >= 48) & (data <= 57), starts, ends, size) * 5,
        _share((data >= 65) & (data <= 90), starts, ends, size) * 5,
        _share(repeats, first, last, count) * 2, _share(width, first, last, count) / 10,
        _share(width <= 3, first, last, count), _share(width >= 12, first, last, count) * 2,
        _share((tail == 46) | (tail == 44), first, last, count) * 3, _share((head | 32 != head) & (head >= 65), first, last, count),
    ])
    return np.clip(out, -3, 3), size, bounds


def with_neighbours(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each line's features followed by those of the line before and after it in the same text (zeros at the ends)."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    before[bounds[:-1]] = 0
    after[bounds[1:] - 1] = 0
    return np.hstack([features, before, after])


@dataclass
class LineField:
    """A two-label chain: a line's score for "good" over "bad", and a score for every pair of neighbouring labels."""

    weights: np.ndarray
    moves: np.ndarray

    def marginals(self, lines: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(probability that a line is good, expected label pairs summed over all lines, log partition by text)."""
        length = np.diff(bounds)
        order = np.argsort(-length, kind="stable")  # texts that still have a line t come first
        start, length = bounds[:-1][order], length[order]
        own = np.zeros((len(lines), 2))
        own[:, 1] = lines @ self.weights
        forward, back = own.copy(), np.zeros_like(own)
        alive = np.searchsorted(-length, -np.arange(length.max(initial=0)), "left")
        for t in range(1, len(alive)):
            at = start[:alive[t]] + t
            forward[at] += np.logaddexp(forward[at - 1, 0, None] + self.moves[0], forward[at - 1, 1, None] + self.moves[1])
        for t in range(len(alive) - 1, 0, -1):
            at = start[:alive[t]] + t
            ahead = back[at] + own[at]
            back[at - 1] = np.logaddexp(ahead[:, 0, None] + self.moves[:, 0], ahead[:, 1, None] + self.moves[:, 1])
        total = np.logaddexp.reduce(forward[bounds[1:] - 1], axis=1)
        each = np.repeat(total, np.diff(bounds))
        inner = np.ones(len(lines), bool)
        inner[bounds[:-1]] = False
        at = np.flatnonzero(inner)
        pairs = np.exp(forward[at - 1, :, None] + self.moves + (own + back)[at, None, :] - each[at, None, None]).sum(axis=0)
        return np.exp(forward[:, 1] + back[:, 1] - each), pairs, total

    def score(self, features: np.ndarray, size: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Each text's mean probability of a good line, weighted by length."""
        good, _, _ = self.marginals(with_neighbours(features, bounds), bounds)
        weight = size + 1.0
        return np.clip(np.add.reduceat(good * weight, bounds[:-1]) / np.add.reduceat(weight, bounds[:-1]), 0, 1)


def fit(features: np.ndarray, bounds: np.ndarray, labels: np.ndarray, rounds: int = 250, penalty: float = 2e-3) -> LineField:
    """Maximum likelihood with a small quadratic penalty, by Adam; every line takes its text's label (1: good)."""
    lines, target = with_neighbours(features, bounds), np.repeat(labels, np.diff(bounds))
    field, texts = LineField(np.zeros(lines.shape[1]), np.zeros((2, 2))), max(len(labels), 1)
    same = np.diff(bounds) - 1
    seen = np.diag([same[labels == 0].sum(), same[labels == 1].sum()]).astype(float)
    speed, spread = np.zeros(lines.shape[1] + 4), np.zeros(lines.shape[1] + 4)
    for n in range(1, rounds + 1):
        good, pairs, _ = field.marginals(lines, bounds)
        now = np.concatenate([field.weights, field.moves.ravel()])
        slope = np.concatenate([lines.T @ (good - target), (pairs - seen).ravel()]) / texts + penalty * now
        speed, spread = 0.9 * speed + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        now = now - 0.1 * (speed / (1 - 0.9 ** n)) / (np.sqrt(spread / (1 - 0.99 ** n)) + 1e-8)
        field = LineField(now[:-4], now[-4:].reshape(2, 2))
    return field


def stretches(bounds: np.ndarray, sizes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(lines, bounds): of each text at most `most` lines in a row, from a place that the text's length draws."""
    length = np.diff(bounds)
    kept = np.minimum(length, most)
    start = bounds[:-1] + (mix(np.add.reduceat(sizes, bounds[:-1]).astype(np.uint64)) % (length - kept + 1).astype(np.uint64)).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(kept)])
    return np.repeat(start - ends[:-1], kept) + np.arange(ends[-1]), ends


def remainder(id_col: str, parts: int) -> Column:
    """CRC-32 of the id as text, modulo `parts`: the fold a document belongs to."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          most: int = TRAINING_DOCUMENTS, most_lines: int = TRAINING_LINES) -> LineField:
    """Fit on at most `most` labelled documents, chosen by a hash of their ids, and at most `most_lines` lines in a row of each.

    Only the features of these lines reach this process, so its memory is bounded.

    Without any labelled document the field knows nothing and gives 0.5.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                features, sizes, bounds = line_features(part.column("text"))
                lines, bounds = stretches(bounds, sizes, most_lines)
                features = features[lines]
                flat = pa.array(features.astype(np.float32).ravel())
                yield pa.RecordBatch.from_arrays(
                    [part.column("label"), pa.ListArray.from_arrays(pa.array((bounds * FEATURES).astype(np.int32)), flat)],
                    ["label", "features"])

    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()) \
        .groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("_id"), "_id").limit(most)  # bounded, so it can go to every task
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "_id") \
        .select("label", "text").mapInArrow(measure, "label int, features array<float>").toArrow().combine_chunks()
    if not rows.num_rows:
        return LineField(np.zeros(3 * FEATURES), np.zeros((2, 2)))
    held = rows["features"].combine_chunks()
    bounds = held.offsets.to_numpy() // FEATURES
    return fit(held.flatten().to_numpy().reshape(-1, FEATURES).astype(float), bounds, rows["label"].to_numpy())


def score_quality(docs: DataFrame, field: LineField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) for every row: 0 to 1, higher for better texts.

    A null or empty text is one empty line and gets that line's score. Null and
    repeated ids are scored as they come. Other input columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(field.score(*line_features(part.column("text"))))], ["doc_id", "score"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(run, "doc_id long, score double")


def keep_quality(docs: DataFrame, field: LineField, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of `docs` whose text scores at least `threshold`, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                yield part.filter(pa.array(field.score(*line_features(part.column(text_col))) >= threshold))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document; a fifth of the labelled ones is held out from training to measure it."""
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    field = train(docs, labels.where(remainder("doc_id", 5) != 0))
    return score_quality(docs, field).select(
        "doc_id", F.coalesce(remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
