"""Packing brings related texts together, wherever they are stored; all texts are made up for the tests."""

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from turnstile.llm.packing import Bm25Index, pack, word_statistics
from turnstile.llm.tokenizers import load_encoder

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer folder")
RNG = random.Random(12)
COMMON = ["".join(RNG.choices("abcdefgh", k=4)) for _ in range(300)]
COLUMNS = "doc_id long, text string, route long, shard string"


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def table(spark, rows, parts):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], COLUMNS).repartition(parts)


@pytest.fixture(scope="module")
def by_topic():
    rows = []
    for topic in range(60):
        own = [f"{topic}t{n}x" for n in range(30)]
        rows += [(topic * 100 + n, " ".join(RNG.choices(COMMON, k=60) + RNG.sample(own, 25))) for n in range(6)]
    RNG.shuffle(rows)
    return rows


def test_related_texts_share_windows_and_storage_does_not_matter(spark, by_topic):
    found = [sorted(map(tuple, pack(table(spark, by_topic, parts), tokenizer(), window=1024, shard_bytes=20000).collect())) for parts in (2, 7)]
    assert found[0] == found[1]
    windows = defaultdict(set)
    for doc_id, _, _, _, _, sequence, _ in found[0]:
        windows[sequence].add(doc_id)
    pairs = [a // 100 == b // 100 for docs in windows.values() for a in docs for b in docs if a < b]
    assert len({s >> 32 for s in windows}) > 5 and np.mean(pairs) > 0.3  # by chance: 5 of 359


def test_neighbours_equal_a_plain_bm25_ranking(spark, by_topic):
    rows = by_topic[:80] + [(9000, None), (9001, ""), (9002, "alone")]
    corpus, texts = word_statistics(table(spark, rows, 3)), [(t or "").split() for _, t in rows]
    held, mean = Counter(w for t in texts for w in set(t)), sum(map(len, texts)) / len(texts)
    assert (corpus.documents, corpus.words, corpus.bytes) == (83, sum(map(len, texts)), sum(len(t or "") for _, t in rows))
    for seed in (0, 7, 79, 80, 82):
        want = []
        for n, text in enumerate(texts):
            score = sum(math.log((83 - held[w] + 0.5) / (held[w] + 0.5)) * text.count(w) * 2.2 / (text.count(w) + 1.2 * (0.25 + 0.75 * len(text) / mean))
                        for w in set(text) & set(texts[seed]) if held[w] < 42)
            if score > 0 and n != seed:
                want.append((-score, n))
        index = Bm25Index(pa.array([t for _, t in rows]), corpus)
        index.unused[seed] = False
        assert list(index.neighbours(seed)) == [n for _, n in sorted(want)]


def test_millions_of_blanks_give_the_ids_of_the_library():
    text = "a" + " " * 2_000_000 + "b"
    assert load_encoder(tokenizer())(text).tolist() == Tokenizer.from_file(tokenizer()).encode(text, add_special_tokens=False).ids


def test_many_copies_are_spread_over_shards(spark):
    copy = " ".join(RNG.choices(COMMON, k=80))
    rows = [(n, copy) for n in range(600)] + [(None, copy)] * 200
    pieces = pack(table(spark, rows, 4), tokenizer(), window=256, shard_bytes=20000).collect()
    shards = Counter(p.sequence_id >> 32 for p in pieces if p.start == 0)
    assert sum(shards.values()) == 800 and max(shards.values()) < 3 * 800 / len(shards) and len(shards) > 10
