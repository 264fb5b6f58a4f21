"""Corpus-wide language-model scores from a sharded n-gram trie.

1. Documents are cut into blocks of bounded size. A block keeps its texts as
   numbers into its own list of distinct words.
2. Each block sends its distinct words and word pairs, with their counts in
   training documents, to shards; the contexts decide the shard, and a context's
   successors are spread over several, the more the more frequent it is, so that no
   word burdens a single shard. A shard of which a block has nothing gets no message.
3. Every shard builds a trie of its part of the corpus and looks up in it what
   each block asked about.
4. The answers go back to the blocks, which add up their documents' scores.

What moves grows with the distinct words and pairs of the blocks. No process
ever holds the model or the vocabulary of the whole corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.ngram_trie import DECODED, SuccessorTrie
from turnstile.llm.words import mix, slices, text_bytes, word_hashes
from turnstile.session import reliable_checkpoint

BLOCK_BYTES = 12 << 20
SHARD_WORDS = 2_000_000
SPREAD = 4
FREQUENT = 1000  # a word that makes up more than one in so many tokens has its share of the shards counted
END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text
DISCOUNT = 0.75
ADDED = 0.1

BLOCKS = ("block long, n_tokens long, doc_id array<long>, held_out array<boolean>, sizes array<int>, "
          "ids binary, words binary, frequent array<struct<word: long, times: long>>")
Lists = tuple[np.ndarray, np.ndarray, np.ndarray]


def _pack(values: np.ndarray) -> bytes:
    """Compressed bytes of an array, lowest bytes of all numbers first."""
    raw = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return pa.compress(raw.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, dtype: type, length: int) -> np.ndarray:
    if not length:
        return np.zeros(0, dtype)
    size = np.dtype(dtype).itemsize
    raw = np.frombuffer(pa.decompress(data, length * size, "zstd"), np.uint8)
    return np.ascontiguousarray(raw.reshape(size, length).T).view(dtype).ravel()


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """One block at a time, as each is large."""
    return (batch.slice(n, 1).to_pylist()[0] for n in range(batch.num_rows))


def _blocks(docs: DataFrame) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", BLOCK_BYTES):
                hashes, bounds = word_hashes(*text_bytes(part.column("text")))
                hashes = np.insert(hashes, bounds[1:], END)
                words, ids, times = np.unique(hashes, return_inverse=True, return_counts=True)
                frequent = np.flatnonzero(times * 2 * FREQUENT >= len(ids))
                yield pa.RecordBatch.from_pylist([{
                    "block": block, "n_tokens": len(ids), "doc_id": part.column("doc_id").to_pylist(),
                    "held_out": part.column("held_out").to_pylist(), "sizes": (np.diff(bounds) + 1).tolist(),
                    "ids": _pack(ids.astype(np.uint32)), "words": words.tobytes(),
                    "frequent": [{"word": w, "times": n} for w, n in zip(words[frequent].view(np.int64).tolist(), times[frequent].tolist())]}], schema)
                block += 1

    schema = pa.schema([("block", pa.int64()), ("n_tokens", pa.int64()), ("doc_id", pa.list_(pa.int64())),
                        ("held_out", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int32())), ("ids", pa.binary()),
                        ("words", pa.binary()), ("frequent", pa.list_(pa.struct([("word", pa.int64()), ("times", pa.int64())])))])
    return docs.mapInArrow(encode, BLOCKS)


class Shards:
    """How many shards there are, and over how many of them each frequent word's successors are spread."""

    def __init__(self, blocks: DataFrame):
        tokens = blocks.agg(F.sum("n_tokens")).first()[0] or 0
        self.number = math.ceil(tokens / SHARD_WORDS) or 1
        frequent = blocks.select(F.inline("frequent")).groupBy("word").agg(F.sum("times").alias("times")) \
            .where(F.col("times") * FREQUENT >= tokens).collect()  # FREQUENT words at most
        found = sorted((r.word & 0xFFFFFFFFFFFFFFFF, max(SPREAD, math.ceil(2 * self.number * r.times / tokens))) for r in frequent)
        self.words = np.array([w for w, _ in found] + [0xFFFFFFFFFFFFFFFF], np.uint64)
        self.spread = np.array([n for _, n in found] + [SPREAD], np.uint64)

    def spread_of(self, words: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.words, words)
        return np.where(self.words[at] == words, self.spread[at], np.uint64(SPREAD))


def _by_shard(shard: np.ndarray) -> dict[int, np.ndarray]:
    """The places of every shard that occurs, each in order."""
    order = np.argsort(shard, kind="stable")
    found, starts = np.unique(shard[order], return_index=True)
    return dict(zip(found.tolist(), np.split(order, starts[1:])))


class Block:
    """A block's distinct words and pairs, by the shard they belong to, and where each token finds its own."""

    def __init__(self, row: dict, shards: Shards):
        self.sizes = np.array(row["sizes"], np.int64)
        self.words = np.frombuffer(row["words"], np.uint64)
        self.ids = _unpack(row["ids"], np.uint32, row["n_tokens"]).astype(np.int64)
        self.trained = np.repeat(~np.array(row["held_out"], bool), self.sizes)
        end = np.searchsorted(self.words, END)
        self.before = np.concatenate([[end], self.ids[:-1]])  # a text follows the end of another
        self.tokens = self.before << 32 | self.ids
        self.pairs = np.sort(self.tokens)
        self.pairs = self.pairs[np.concatenate([[True], self.pairs[1:] != self.pairs[:-1]])]
        context, successor = self.words[self.pairs >> 32], mix(self.words[self.pairs & 0xFFFFFFFF])
        self.context, self.successor = context, (successor >> np.uint64(32)).astype(np.uint32)
        self.words_of = _by_shard((mix(self.words) % np.uint64(shards.number)).astype(np.uint32))
        spread = shards.spread_of(self.words)[self.pairs >> 32]
        self.pairs_of = _by_shard((mix(mix(context) + successor % spread * np.uint64(0x9E3779B97F4A7C15))
                                   % np.uint64(shards.number)).astype(np.uint32))


def _requests(blocks: DataFrame, shards: Shards) -> DataFrame:
    """What each block asks of each shard: words and pairs with their counts in the block's training documents."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                block = Block(row, shards)
                counts = np.bincount(block.ids[block.trained], minlength=len(block.words)).astype(np.uint32)
                places = np.searchsorted(block.pairs, np.sort(block.tokens[block.trained]))
                pair_counts = np.bincount(places, minlength=len(block.pairs)).astype(np.uint32)
                out, nothing = [], np.zeros(0, np.int64)
                for shard in block.words_of.keys() | block.pairs_of.keys():
                    own, pair = block.words_of.get(shard, nothing), block.pairs_of.get(shard, nothing)
                    context = block.context[pair]
                    first = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]])[:len(pair)])
                    out.append({
                        "shard": shard, "block": row["block"], "n_words": len(own), "n_contexts": len(first), "n_pairs": len(pair),
                        "words": block.words[own].tobytes(), "word_counts": _pack(counts[own]),
                        "contexts": context[first].tobytes(), "sizes": _pack(np.diff(first, append=len(pair)).astype(np.uint32)),
                        "successors": block.successor[pair].tobytes(), "pair_counts": _pack(pair_counts[pair])})
                yield pa.RecordBatch.from_pylist(out, schema)

    numbers, bodies = ("n_words", "n_contexts", "n_pairs"), ("words", "word_counts", "contexts", "sizes", "successors", "pair_counts")
    schema = pa.schema([("shard", pa.int64()), ("block", pa.int64()), *((n, pa.int64()) for n in numbers),
                        *((b, pa.binary()) for b in bodies)])
    return blocks.mapInArrow(ask, "shard long, block long, " + ", ".join(f"{n} long" for n in numbers) + ", "
                             + ", ".join(f"{b} binary" for b in bodies))


def _answer(group: pa.Table) -> pa.Table:
    """Build one shard's part of the model and look up every block's words and pairs in it."""
    rows = group.to_pylist()
    words = [np.frombuffer(r["words"], np.uint64) for r in rows]
    known, which = np.unique(np.concatenate(words), return_inverse=True)
    counts = np.bincount(which, np.concatenate([_unpack(r["word_counts"], np.uint32, r["n_words"]) for r in rows]),
                         len(known)).astype(np.int64)
    asked = [(np.frombuffer(r["contexts"], np.uint64), _unpack(r["sizes"], np.uint32, r["n_contexts"]),
              np.frombuffer(r["successors"], np.uint32)) for r in rows]
    seen = np.concatenate([_unpack(r["pair_counts"], np.uint32, r["n_pairs"]) for r in rows])
    learned = seen > 0
    trie = SuccessorTrie(np.concatenate([np.repeat(c, n) for c, n, _ in asked])[learned],
                         np.concatenate([s for _, _, s in asked])[learned], seen[learned])
    return pa.table({
        "block": [r["block"] for r in rows], "shard": [r["shard"] for r in rows],
        "word_counts": [_pack(counts[np.searchsorted(known, w)].astype(np.uint64)) for w in words],
        "pair_codes": [_pack(trie.codes_of(*a)) for a in asked],
        "tokens": pa.array([int(counts.sum())] + [0] * (len(rows) - 1)),
        "types": pa.array([int((counts > 0).sum())] + [0] * (len(rows) - 1))})


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                prior: float = 300.0) -> DataFrame:
    """Log10 probabilities of every text, from a model of the texts where `held_out` is false.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens seen
    in training), train_tokens, base_score (single words with 0.1 added to every
    count) and score. score takes a word's probability after the word before it:
    the pair's count, and `prior` times the word's own probability, over the
    context's count and `prior`. As in base_score, all words that training
    lacks are one unknown word; it gets what is discounted from the others.

    A null or empty text has its end as only token. Null and repeated ids are
    scored as they come; a null `held_out` counts as false. With no text to
    learn from, the unknown word has all probability. Other input columns are
    ignored.
    """
    blocks = reliable_checkpoint(_blocks(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col(text_col).alias("text"))))
    shards = Shards(blocks)
    answers = reliable_checkpoint(_requests(blocks, shards).groupBy("shard").applyInArrow(
        _answer, "block long, shard long, word_counts binary, pair_codes binary, tokens long, types long"))
    total, types = (x or 0 for x in answers.agg(F.sum("tokens"), F.sum("types")).first())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, np.int64)
        for batch in batches:
            for row in _rows(batch):
                block = Block(row, shards)
                counts, codes = np.zeros(len(block.words), np.uint64), np.zeros(len(block.pairs), np.uint16)
                for part in row["answers"]:
                    own, pair = block.words_of.get(part["shard"], nothing), block.pairs_of.get(part["shard"], nothing)
                    counts[own] = _unpack(part["word_counts"], np.uint64, len(own))
                    codes[pair] = _unpack(part["pair_codes"], np.uint16, len(pair))
                counts = counts.astype(float)
                alone = np.where(counts > 0, counts - DISCOUNT, DISCOUNT * types) / total if total else np.ones(len(counts))
                base = np.log10((counts + ADDED) / (total + ADDED * (types + 1)))
                pair = DECODED[codes[np.searchsorted(block.pairs, block.tokens)]]
                chance = np.log10((pair + prior * alone[block.ids]) / (counts[block.before] + prior))
                starts = np.cumsum(block.sizes) - block.sizes
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_id"], pa.int64()), pa.array(row["held_out"], pa.bool_()), pa.array(block.sizes),
                    pa.array(np.add.reduceat((counts > 0).astype(np.int64)[block.ids], starts)),
                    pa.array(np.full(len(starts), total)), pa.array(np.add.reduceat(base[block.ids], starts)),
                    pa.array(np.add.reduceat(chance, starts))],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    back = answers.groupBy("block").agg(F.collect_list(F.struct("shard", "word_counts", "pair_codes")).alias("answers"))
    return blocks.join(back, "block").mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a model learned from nine tenths of them."""
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"),
                       F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0)
