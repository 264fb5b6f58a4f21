"""Language identification with error-correcting output codes.

Every language has a codeword, and the codewords differ in many of their bits. One
binary classifier per bit reads a text's letter n-grams and predicts that bit. The
text goes to the language whose codeword costs least: a bit costs more the further
its classifier leans the other way, and counts by how well that classifier knows
the language. A few wrong bits do no harm, and a runner-up that costs hardly more
marks the text as ambiguous.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.llm.line_quality import remainder
from turnstile.llm.words import SEGMENT_BYTES, slices, text_bytes

TRAINING_DOCUMENTS = 2000
BUCKETS = 4096
SIZES = (1, 2, 3, 4)
UNKNOWN = "und"
HAS_LETTER = r"\p{L}"
TEXTS_AT_ONCE = 512

# Bytes of letters as they are, A-Z in lower case; everything else in ASCII separates words.
_LETTERS = np.where(np.arange(256) >= 128, np.arange(256), 32).astype(np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)


def gram_features(column: pa.Array) -> np.ndarray:
    """One row per text: the square roots of its n-grams' shares, by hash bucket and with every size counting the same."""
    edge, space = (pa.scalar(x, pa.large_string()) for x in ("", "   "))
    padded = pc.binary_join_element_wise(edge, pc.utf8_lower(column.cast(pa.large_string()).fill_null("")), edge, space)
    data, offsets = text_bytes(padded)
    data, longest = _LETTERS[data], max(SIZES)
    counts = np.zeros(len(column) * BUCKETS, np.float32)
    for at in range(0, len(data), SEGMENT_BYTES):
        part = data[at:at + SEGMENT_BYTES + longest - 1]
        part = np.append(part, np.full(longest - 1, 32, np.uint8)) if at + SEGMENT_BYTES >= len(data) else part
        length = min(SEGMENT_BYTES, len(data) - at)
        owner = np.repeat(np.arange(len(column)), np.diff(np.clip(offsets, at, at + length))) * BUCKETS
        gram, told = np.zeros(length, np.uint64), part[:length] != 32
        for size in range(1, longest + 1):
            gram = gram << np.uint64(8) | part[size - 1:size - 1 + length]
            if size in SIZES:
                bucket = (gram * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64) % (BUCKETS // len(SIZES))
                bucket += SIZES.index(size) * (BUCKETS // len(SIZES))
                counts += np.bincount((owner + bucket)[told], minlength=len(counts)).astype(np.float32)
    shares = counts.reshape(len(column), len(SIZES), -1)
    return np.sqrt(shares / np.maximum(shares.sum(axis=2, keepdims=True), 1)).reshape(len(column), BUCKETS)


def codewords(languages: int, draws: int = 200) -> np.ndarray:
    """One row of -1 and 1 per language: all ways to part up to five languages, else the widest-spread of random codes."""
    if languages <= 5:
        splits = np.arange(1, 2 ** max(languages - 1, 0))
        return np.where(splits >> np.arange(languages)[:, None] & 1, 1, -1)
    rng, bits = np.random.default_rng(languages), math.ceil(10 * math.log2(languages))

    def nearest(code: np.ndarray) -> int:
        agree = code @ code.T
        np.fill_diagonal(agree, -bits)
        return int(agree.max())
    return min((rng.choice([-1, 1], (languages, bits)) for _ in range(draws)), key=nearest)


@dataclass
class LanguageCode:
    """Learned languages, their codewords, a linear classifier per bit, and how far each classifier is trusted per language."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index of the cheapest language, how much cheaper it is than the next: 0 for a tie, up to 1) of each text."""
        margin = np.hstack([features, np.ones((len(features), 1), np.float32)]) @ self.weights
        off = np.maximum(1 - margin[:, None, :] * self.code, 0) ** 2
        cost = (off * self.trust).sum(axis=2)
        best = cost.argmin(axis=1)
        if len(self.languages) == 1:
            return best, np.ones(len(best))
        two = np.partition(cost, 1, axis=1)
        return best, 1 - two[:, 0] / np.maximum(two[:, 1], 1e-12)


def fit(features: np.ndarray, labels: np.ndarray, languages: list[str], penalty: float = 0.1) -> LanguageCode:
    """Least squares with a quadratic penalty for every bit.

    Trust in a classifier is its share of right answers about a language, on texts
    left out of the fit one at a time (which least squares gives in closed form).
    """
    code = codewords(len(languages))
    lines = np.hstack([features, np.ones((len(features), 1), features.dtype)]).astype(np.float64)
    target = code[labels].astype(float)
    inverse = np.linalg.inv(lines @ lines.T + penalty * np.eye(len(lines)))
    dual = inverse @ target
    right = (target - dual / np.diag(inverse)[:, None]) * target > 0
    trust = np.array([right[labels == k].mean(axis=0) for k in range(len(languages))]) + 1e-3
    return LanguageCode(languages, code, (lines.T @ dual).astype(np.float32), trust / trust.sum(axis=1, keepdims=True))


def train(docs: DataFrame, most: int = TRAINING_DOCUMENTS, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang") -> LanguageCode | None:
    """Learn every language of `docs` from about `most` documents in all, equally many of each, chosen by a hash of their ids.

    Only rows with an id, a language and a letter are used; without any there is
    nothing to learn, and the result is None. Of rows that repeat an id, one counts.
    Only n-gram features of fixed size reach this process.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                features = [pa.array([x.tobytes() for x in gram_features(part.column("text").slice(at, TEXTS_AT_ONCE)).astype(np.float16)],
                                     pa.binary()) for at in range(0, part.num_rows, TEXTS_AT_ONCE)]
                yield pa.RecordBatch.from_arrays([part.column("lang"), pa.concat_arrays(features)], ["lang", "features"])

    known = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")) \
        .where("id is not null and lang is not null")
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    each = math.ceil(most / max(sizes.count(), 1))
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    # Four times as many as are needed, whatever the number of tasks.
    few = known.select("id", "lang").join(F.broadcast(sizes), "lang").where(draw * F.col("size").cast("double") <= F.lit(4 * each << 30))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(draw, "id"))
    chosen = few.withColumn("place", place).where(F.col("place") <= each).select("id").distinct()
    rows = known.join(F.broadcast(chosen), "id").where(F.col("text").rlike(HAS_LETTER)) \
        .groupBy("id").agg(F.min(F.struct("lang", "text")).alias("row")).select("row.*") \
        .mapInArrow(measure, "lang string, features binary").toArrow()
    if not rows.num_rows:
        return None
    names = np.array(rows["lang"].to_pylist())
    languages, labels = np.unique(names, return_inverse=True)
    features = np.stack([np.frombuffer(x, np.float16) for x in rows["features"].to_pylist()]).astype(np.float32)
    order = np.lexsort([features[:, n] for n in range(8)] + [labels])  # the same model, however Spark deals the rows
    return fit(features[order], labels[order], languages.tolist())


def identify(docs: DataFrame, model: LanguageCode | None, ambiguous: float = 0.2, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score, ambiguous) for every row of `docs`.

    score is how much less the language costs than the runner-up, from 0 (a tie) to
    1; below `ambiguous` the text is marked. A null text, a text without any letter,
    and every text if `model` is None, get "und" with score 0. Null and repeated ids
    are read as they come. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*(model.languages if model else []), UNKNOWN])
        for batch in batches:
            for part in slices(batch, "text"):
                for at in range(0, part.num_rows, TEXTS_AT_ONCE):
                    few = part.slice(at, TEXTS_AT_ONCE)
                    readable = few.column("readable").fill_null(False).to_numpy(zero_copy_only=False)
                    best, score = np.full(few.num_rows, len(names) - 1), np.zeros(few.num_rows)
                    if model and readable.any():
                        best[readable], score[readable] = model.decode(gram_features(few.column("text").filter(pa.array(readable))))
                    yield pa.RecordBatch.from_arrays(
                        [few.column("doc_id"), names.take(pa.array(best)), pa.array(score), pa.array(score < ambiguous)],
                        ["doc_id", "lang_pred", "score", "ambiguous"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.col(text_col).rlike(HAS_LETTER).alias("readable")) \
        .mapInArrow(run, "doc_id long, lang_pred string, score double, ambiguous boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a fifth of the documents is held out from training to measure it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify(docs, train(docs.where(remainder("doc_id", 5) != 0)))
    return found.select("doc_id", F.coalesce(remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "lang_pred",
                        "score", "ambiguous")
