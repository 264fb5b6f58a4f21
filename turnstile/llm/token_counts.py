"""Token counts of documents through a cache keyed by content and tokenizer version.

The cache is a Parquet folder with one row per content digest and tokenizer
digest. A run joins its documents to it, encodes each distinct text that the
cache lacks once, appends the new counts, and reads every count from the cache.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import partial
from importlib.metadata import version

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.frequent_keys import join_frequent
from turnstile.llm.words import find_words, slices, text_bytes
from turnstile.session import reliable_checkpoint, work_folder

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens long"
WORDS_REMEMBERED = 2_000_000
WORDS_AT_ONCE = 4096


def tokenizer_version(path: str) -> str:
    """Digest of a tokenizer file and of the version of the library that reads it."""
    library = "sentencepiece" if path.endswith(".model") else "tokenizers"
    with open(path, "rb") as f:
        return hashlib.sha256(f.read() + f"{library} {version(library)}".encode()).hexdigest()


def _encoder(path: str):
    """A function from texts to their numbers of tokens, without begin, end or other added special tokens."""
    if path.endswith(".model"):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(x) for x in model.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
    from tokenizers import Tokenizer
    model = Tokenizer.from_file(path)
    model.no_truncation()
    model.no_padding()
    return lambda texts: [len(x.ids) for x in model.encode_batch_fast(texts, add_special_tokens=False)]


def _encode_texts(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    encode = _encoder(path)
    for batch in batches:
        for part in slices(batch, "text", 1 << 20):
            counts = encode(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([part.column("content"), pa.array(counts, pa.int64())],
                                             ["content", "n_tokens"])


def _encode_words(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Like `_encode_texts`, but a task encodes each distinct word once and adds up the words' counts."""
    encode = _encoder(path)
    known, sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        for part in slices(batch, "text"):
            data, offsets = text_bytes(part.column("text"))
            words = find_words(data, offsets, lower=False)
            distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
            if len(known) > WORDS_REMEMBERED:
                known, sizes = known[:0], sizes[:0]
            fresh = np.flatnonzero(~np.isin(distinct, known, assume_unique=True))
            raw, found = data.tobytes(), []
            for a in range(0, len(fresh), WORDS_AT_ONCE):
                at = first[fresh[a:a + WORDS_AT_ONCE]]
                found += encode([raw[i:j].decode() for i, j in zip(words.begin[at].tolist(), words.end[at].tolist())])
            known = np.concatenate([known, distinct[fresh]])
            order = np.argsort(known)
            known, sizes = known[order], np.concatenate([sizes, np.array(found, np.int64)])[order]
            each = sizes[np.searchsorted(known, distinct)][which]
            total = np.concatenate([[0], np.cumsum(each)])[words.bounds]
            yield pa.RecordBatch.from_arrays([part.column("content"), pa.array(np.diff(total))], ["content", "n_tokens"])


def token_counts(docs: DataFrame, tokenizer: str, cache: str, id_col: str = "doc_id", text_col: str = "text",
                 words_apart: bool = False) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of `docs`; new counts are appended to the `cache` folder.

    `tokenizer` is a file every executor can open: .json for the tokenizers
    library, .model for sentencepiece. Set `words_apart` for a tokenizer that
    drops white space and never joins what it parts: texts that differ only in
    white space then share a cache entry, and tasks count word by word.

    A null text counts as empty. Null and repeated ids are returned as they
    come. Other input columns are ignored.
    """
    spark, key = docs.sparkSession, tokenizer_version(tokenizer)
    text = F.coalesce(F.col(text_col), F.lit(""))
    content = F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")) if words_apart else text
    texts = docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
                        text.alias("text"), F.unhex(F.sha2(content.cast("binary"), 256)).alias("content"))
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("ignore").parquet(cache)

    def stored() -> DataFrame:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == key) \
            .groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    # Repeated texts shrink to one before they are shuffled, however many there are of one.
    missing = texts.select("content", "text").dropDuplicates(["content"]).join(stored(), "content", "left_anti")
    encode = partial(_encode_words if words_apart else _encode_texts, path=tokenizer)
    missing.mapInArrow(encode, "content binary, n_tokens long") \
        .select("content", F.lit(key).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)
    digests = reliable_checkpoint(texts.drop("text"))
    return join_frequent(digests, stored(), "content", "doc_id").select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Tokens of every document under the word-piece vocabulary, and whether they exceed a context of `limit`."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = token_counts(spark.read.parquet(f"{folder}/documents.parquet"), path,
                          work_folder(spark, "token-counts"), words_apart=True)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
