"""Packing of documents into training sequences that hold related texts.

Words are weighted by how many documents of the whole corpus hold them. A rare word
that a document shares with others decides its shard, so related texts meet wherever
they were stored, and no word gathers more than a bounded number of documents. Every
shard has a BM25 inverted index. A window opens with a seed document; the index returns
the seed's nearest documents that are still unused, best first, and they fill the window.
The last one is cut at the window's end and its rest opens, as seed, the next window.
So no token is lost and no window but a shard's last has room left.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.tokenizers import load_encoder
from turnstile.llm.words import find_words, mix, slices, text_bytes

K1, B = 1.2, 0.75
SHARD_BYTES = 4 << 20
BUCKET_BITS = 21  # word statistics take 8 MB, whatever the corpus
STRETCH = 1 << 11  # buckets that are summed together
RARE = 100
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


@dataclass
class WordStatistics:
    """The corpus as a whole: documents, words, bytes, and for every bucket of words the documents that hold one."""

    documents: int
    words: int
    bytes: int
    held: np.ndarray

    def weights(self, hashes: np.ndarray) -> np.ndarray:
        held = self.held[_buckets(hashes)].astype(float)
        return np.log(np.maximum(self.documents - held + 0.5, 0.5) / (held + 0.5))


def word_statistics(docs: DataFrame, text_col: str = "text") -> WordStatistics:
    """Count over all documents. Words that share a bucket count together, so a word is never taken for rarer than it is."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, totals = np.zeros(1 << BUCKET_BITS, np.int64), np.zeros(3, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                words = find_words(data, offsets)
                owner = np.repeat(np.arange(part.num_rows), np.diff(words.bounds)) << BUCKET_BITS
                once = np.sort(owner | _buckets(words.hashes))
                once = once[np.concatenate([[True], once[1:] != once[:-1]])[:len(once)]]
                held += np.bincount(once & ((1 << BUCKET_BITS) - 1), minlength=len(held))
                totals += part.num_rows, len(words.hashes), len(data)
        found = np.flatnonzero(held)
        cuts = np.searchsorted(found, np.arange(0, len(held) + 1, STRETCH))
        full = np.flatnonzero(np.diff(cuts))
        rows = [(n, (found[cuts[n]:cuts[n + 1]] % STRETCH).astype("<u2").tobytes(), held[found[cuts[n]:cuts[n + 1]]].tobytes()) for n in full.tolist()]
        rows.append((-1, np.arange(3, dtype="<u2").tobytes(), totals.tobytes()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], ["stretch", "buckets", "held"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, stretch = np.zeros(STRETCH, np.int64), None
        for batch in batches:
            stretch = batch["stretch"][0].as_py()
            for buckets, held in zip(batch["buckets"].to_pylist(), batch["held"].to_pylist()):
                total[np.frombuffer(buckets, "<u2")] += np.frombuffer(held, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([stretch], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["stretch", "held"])

    # One row per task and stretch of buckets, and the sums are taken stretch by stretch.
    found = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "stretch int, buckets binary, held binary") \
        .groupBy("stretch").applyInArrow(add, "stretch int, held binary").toArrow()
    stretches = {n: np.frombuffer(x, np.int64) for n, x in zip(found["stretch"].to_pylist(), found["held"].to_pylist())}
    held, totals = np.zeros(1 << BUCKET_BITS, np.int64), stretches.pop(-1, np.zeros(3, np.int64))
    for n, counts in stretches.items():
        held[n * STRETCH:(n + 1) * STRETCH] = counts
    return WordStatistics(*totals[:3].tolist(), np.minimum(held, np.iinfo(np.uint32).max).astype(np.uint32))


def _routes(part: pa.RecordBatch, corpus: WordStatistics) -> np.ndarray:
    """For every text, one of the rare words it shares with others, drawn by hash, so that related texts draw alike.

    Words are drawn in proportion to the square of their BM25 weight. A text without
    such a word goes by its id, and one without an id by its place.
    """
    words = find_words(*text_bytes(part.column("text")))
    shared = corpus.held[_buckets(words.hashes)]
    at = np.flatnonzero((shared >= 2) & (shared <= RARE))
    rare = words.hashes[at]
    chance = ((mix(rare) >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)
    drawn = np.full(len(shared) + 1, np.inf)
    drawn[at] = -np.log(chance) / np.maximum(corpus.weights(rare), 0.1) ** 2
    route = np.minimum.reduceat(drawn, words.bounds[:-1]) if part.num_rows else drawn[:0]
    alone = np.isinf(route) | (np.diff(words.bounds) == 0)
    ids = part.column("doc_id")
    own = np.where(ids.is_null(), np.arange(part.num_rows), ids.fill_null(0)).astype(np.int64).view(np.uint64)
    return (mix(np.where(alone, own + np.uint64(1), route.view(np.uint64))) >> np.uint64(1)).astype(np.int64)


class Bm25Index:
    """An inverted index over the texts of one shard; words that more than half of the corpus holds carry no weight."""

    def __init__(self, column: pa.Array, corpus: WordStatistics):
        words = find_words(*text_bytes(column))
        n, length = len(column), np.diff(words.bounds)
        bits = np.uint64(max(n, 1).bit_length())  # a word's hash with the document in its lowest bits: one sort orders both
        pairs = np.sort(words.hashes >> bits << bits | np.repeat(np.arange(n, dtype=np.uint64), length))
        fresh = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])[:len(pairs)])
        times, pairs = np.diff(fresh, append=len(pairs)), pairs[fresh]
        hashes, doc = pairs >> bits, (pairs & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        new = np.concatenate([[True], hashes[1:] != hashes[:-1]])[:len(pairs)]
        term = np.cumsum(new) - 1
        held, weight = np.bincount(term), corpus.weights(hashes[new] << bits)
        useful = (held > 1) & (weight > 0)
        picked = useful[term]
        term, doc, times = term[picked], doc[picked], times[picked]
        norm = K1 * (1 - B + B * length * corpus.documents / max(corpus.words, 1))
        self.docs, self.scores = doc, (weight[term] * times * (K1 + 1) / (times + norm[doc])).astype(np.float32)
        self.starts = np.searchsorted(term, np.arange(len(held) + 1))
        order = np.argsort(doc.astype(np.uint16) if n < 1 << 16 else doc, kind="stable")
        self.terms, self.own = term[order], np.searchsorted(doc[order], np.arange(n + 1))
        self.unused = np.ones(n, bool)

    def neighbours(self, seed: int) -> Iterator[int]:
        """Unused documents that share a weighted word with the seed, best score first; each counts as used once taken."""
        terms = self.terms[self.own[seed]:self.own[seed + 1]]
        first, size = self.starts[terms], self.starts[terms + 1] - self.starts[terms]
        at = np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)
        scores = np.bincount(self.docs[at], self.scores[at], len(self.unused)) * self.unused
        while len(scores) and scores[best := int(scores.argmax())] > 0:
            scores[best] = 0
            self.unused[best] = False
            yield best

    def order(self, room: "Windows", sizes: np.ndarray) -> Iterator[int]:
        """All documents, each after what its window already holds."""
        for seed in range(len(sizes)):
            if not self.unused[seed]:
                continue
            self.unused[seed] = False
            current = seed
            while current is not None:
                yield current
                opened, near = room.windows, self.neighbours(current) if room.used else iter(())
                current = None
                for found in near:
                    if room.used + sizes[found] >= room.size:  # it opens the next window and is its seed
                        current = found
                        break
                    yield found
                    if room.windows != opened:
                        break


class Windows:
    """Cuts a stream of documents into pieces at the end of every window."""

    def __init__(self, size: int, first: int):
        self.size, self.first, self.windows, self.used = size, first, 0, 0
        self.tail: list[list] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[list]:
        """The pieces of windows that are now full; those of the open window are kept back."""
        at = 0
        while at < len(ids):
            length = min(self.size - self.used, len(ids) - at)
            self.tail.append([doc_id, at, length, ids[at:at + length], len(ids), self.first + self.windows, self.used])
            at, self.used = at + length, self.used + length
            if self.used == self.size:
                yield from self.tail
                self.tail, self.used, self.windows = [], 0, self.windows + 1

    def close(self) -> Iterator[list]:
        """The open window as sequences whose lengths are powers of two, so that they need no padding."""
        rest, left, room, offset = self.tail, self.used, 0, 0
        for doc_id, start, length, ids, total, _, _ in rest:
            at = 0
            while at < length:
                if not room:
                    room, offset = 1 << (left.bit_length() - 1), 0
                    left, self.windows = left - room, self.windows + 1
                step = min(room, length - at)
                yield [doc_id, start + at, step, ids[at:at + step], total, self.first + self.windows - 1, offset]
                at, room, offset = at + step, room - step, offset + step
        self.tail, self.used = [], 0


def pack(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1, id_col: str = "doc_id",
         text_col: str = "text", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Pack every document into sequences of at most `window` tokens (a power of two); one row per piece.

    Returns doc_id, start (tokens of the document before the piece), length, ids
    (little-endian unsigned 32-bit integers), doc_tokens (with `end_id`, which
    closes every document), sequence_id and offset (tokens of the sequence before
    the piece). `tokenizer` is a file every executor can open.

    `docs` is read twice; how its rows are dealt to files changes nothing, unless ids are null.

    A null or empty text is `end_id` alone. Null and repeated ids are packed as
    they come. Other input columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    corpus = word_statistics(docs)
    shards = max(1, round(corpus.bytes / shard_bytes))
    shared = docs.sparkSession.sparkContext.broadcast(corpus)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                route = _routes(part, shared.value)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(route % shards), pa.array(route)],
                                                 ["doc_id", "text", "shard", "route"])

    def run(key: tuple, shard: pa.Table) -> pa.Table:
        encode = load_encoder(tokenizer)
        room = Windows(window, key[0].as_py() << 32)
        end = np.array([end_id], "<u4")

        def table(pieces: list[list]) -> pa.RecordBatch:
            doc_id, start, length, ids, total, sequence, offset = zip(*pieces)
            kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
            columns = (doc_id, start, length, [x.tobytes() for x in ids], total, sequence, offset)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                              [x.split()[0] for x in PIECES.split(", ")])

        shard = shard.sort_by([("route", "ascending"), ("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
        texts, names = shard["text"].combine_chunks(), shard["doc_id"].to_pylist()
        ids = [np.concatenate([encode(x.as_py() or "").astype("<u4"), end]) for x in texts]
        pieces = []
        for doc in Bm25Index(texts, shared.value).order(room, np.array([len(x) for x in ids])):
            pieces += room.add(names[doc], ids[doc])
        return pa.Table.from_batches([table(pieces + list(room.close()))])

    return docs.mapInArrow(deal, "doc_id long, text string, shard long, route long").groupBy("shard").applyInArrow(run, PIECES)


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Pieces with a CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document packed into sequences of 2048 byte-level BPE tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return piece_digests(pack(spark.read.parquet(f"{folder}/documents.parquet"), path))
