"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up for the tests."""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from turnstile.llm.chat_perspectives import perspectives
from turnstile.llm.decontamination import benchmark_leaks, drop_leaks
from turnstile.llm.language_model import score_texts
from turnstile.llm.legacy_archives import read_arc, read_warc, write_warc
from turnstile.llm.line_quality import keep_quality, score_quality, train
from turnstile.llm.near_duplicates import drop_near_duplicates, near_duplicates
from turnstile.llm.nearest_vectors import nearest_vectors
from turnstile.llm.ngram_trie import DECODED, EliasFano, quantise
from turnstile.llm.packing import pack
from turnstile.llm.sharding import assign_shards
from turnstile.llm.token_counts import token_counts

DOCS = "doc_id long, text string, _kept_id string, key int, content string"
RNG = random.Random(11)
VOCABULARY = ["".join(RNG.choices("abcdefghijklmnop", k=RNG.randint(2, 8))) for _ in range(400)]
TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizer folder")


def prose(n):
    return " ".join(RNG.choices(VOCABULARY, k=n))


def edited(text, changes):
    words = text.split()
    for at in RNG.sample(range(len(words)), changes):
        words[at] = RNG.choice(VOCABULARY)
    return " ".join(words)


ODD = [None, "", "   \n\t", "One", "one two\tthree", "ONE two three", "é ß 漢字 <|endoftext|> it's 3.5", " x y\r\nz", "a" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    source = prose(150)
    texts = [*ODD, *[prose(RNG.randint(1, 300)) for _ in range(60)], *[source] * 5,
             *[edited(source, n % 6) for n in range(60)], prose(30000)]
    rows = [(n, t, "x", 1, "y") for n, t in enumerate(texts)]
    rows += [rows[20], rows[20], (None, prose(50), None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(docs, empty):
    rows = [(r.doc_id, shingles(r.text)) for r in docs.collect() if r.doc_id is not None]
    group = {i: i for i, _ in rows}
    for a, x in rows:
        for b, y in rows:
            if a < b and x and 100 * len(x & y) >= 85 * len(x | y) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = [r for r in near_duplicates(docs).collect() if r.doc_id is not None]
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found) == \
        sorted((i, len(s), group[i], group[i] == i) for i, s in rows)
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.where("doc_id IS NOT NULL").collect()) == sorted({g for g in group.values()})
    assert left.where("doc_id IS NULL").count() == 1 and near_duplicates(empty).count() == 0


@needs_tokenizers
def test_packed_pieces_restore_every_document(docs, empty):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = pack(docs, path, window=256).collect()
    built = {}
    for p in sorted((p for p in pieces if p.doc_id not in (None, 20)), key=lambda p: (p.doc_id, p.start)):
        assert len(built.setdefault(p.doc_id, [])) == p.start
        built[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    assert built == {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]
                     for r in docs.collect() if r.doc_id not in (None, 20)}
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert ends.get(p.sequence_id, 0) == p.offset
        ends[p.sequence_id] = p.offset + p.length
    assert all(n <= 256 and n & (n - 1) == 0 for n in ends.values())
    assert pack(empty, path).count() == 0


def test_leaks_are_found_with_other_numbers_and_names_but_consistent_slots(spark, empty):
    item = "A train leaves Boston at 40 km per hour and a second train leaves Boston two hours later at 60 km per hour to reach it"
    changed = item.replace("Boston", "Denver").replace("40", "75").replace("60", "95")
    mixed = changed.replace("leaves Denver two", "leaves Oslo two")
    plain, other = prose(100), prose(20)
    rows = [(1, f"{plain}. {item}. {plain}"), (2, f"{plain}. {changed}. {plain}"), (3, f"{plain}. {mixed}. {plain}"),
            (4, plain), (5, None), (6, other.upper()), (None, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("size", F.lit("x"))
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "the"), (10, other), (None, plain)], "item_id long, text string")
    found = {r.doc_id: r.changed_slots for r in benchmark_leaks(docs, benchmark).collect()}
    assert set(found) == {1, 2, 6} and found[1] == 0 and found[2] == 3
    assert {r.doc_id for r in drop_leaks(docs, benchmark).collect()} == {3, 4, 5, None}
    assert benchmark_leaks(empty, benchmark).count() == 0
    assert benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def leaks_of(spark, item, *texts):
    """The numbers of the texts that hold the item, with the count of its changed slots."""
    docs = spark.createDataFrame([(n, f"{prose(40)}. {text} {prose(40)}") for n, text in enumerate(texts)], "doc_id long, text string")
    found = benchmark_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    return {r.doc_id: r.changed_slots for r in found}


def test_two_numbers_of_an_item_may_become_the_same(spark):
    item = "On the table there are 3 apples and 5 pears, so how many pieces of fruit are on the table?"
    assert leaks_of(spark, item, item.replace("3", "4").replace("5", "4")) == {0: 2}


def test_a_word_more_or_other_does_not_hide_an_item(spark):
    item = "the old farmer put red apples and green pears into a basket and took them all to the market in town"
    short = "a farmer with red apples and green pears went to the market in town"
    assert leaks_of(spark, item, item.replace("into a", "carefully into a"), item.replace("into", "inside"), item[:50]) == {0: 0, 1: 0}
    assert leaks_of(spark, short, short.replace("pears", "plums"), short.replace("pears", "ripe pears"), short[:35]) == {0: 0, 1: 0}


def test_names_may_open_sentences(spark):
    item = "Maria has 3 apples. Maria buys 4 more apples. How many apples does Maria have now?"
    other = item.replace("Maria", "Peter")
    assert leaks_of(spark, item, item, other, other.replace("Peter buys", "Oskar buys"), other.replace("How many", "So how many")) == {0: 0, 1: 1, 3: 1}


def test_items_dense_in_numbers_are_found_with_other_numbers(spark):
    item = "Sort the numbers 4, 9, 1, 7, 3, 8 in order"
    assert leaks_of(spark, item, item, "Sort the numbers 14, 2, 6, 5, 11, 13 in order", "Rows 14, 2, 6, 5, 11, 13, 17, 20, 21 in all") == {0: 0, 1: 6}
    bare = "4 9 1 7 3 8 2 6 5"
    assert leaks_of(spark, bare, bare, "14 2 6 5 11 13 12 16 15") == {0: 0}


def test_a_new_shard_takes_records_only_into_itself(spark, docs, empty):
    many = spark.range(4000).selectExpr("id AS doc_id", "CAST(id AS STRING) AS text")
    rows = assign_shards(many, [1.0, 1.0, 2.0], [1.0, 1.0, 2.0, 1.0]).collect()
    assert all(r.grown_shard in (r.shard, 3) for r in rows)
    share = Counter(r.shard for r in rows)
    assert abs(share[2] / 4000 - 0.5) < 0.04 and abs(sum(r.grown_shard == 3 for r in rows) / 4000 - 0.2) < 0.04
    odd = assign_shards(docs, [1.0] * 3, [1.0] * 4).collect()
    assert len(odd) == docs.count()
    for shard in range(3):
        slots = sorted(r.slot for r in odd if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert assign_shards(empty, [1.0], [1.0, 1.0]).count() == 0


def test_neighbours_against_brute_force(spark):
    vectors = np.random.default_rng(3).normal(size=(900, 16)).round(3)
    vectors[100:160] = vectors[0]
    rows = [(n, v.tolist(), "x") for n, v in enumerate(vectors)]
    rows += [(1000, None, "x"), (1100, [0.0] * 16, "x"), (1200, [float("nan")] * 16, "x"), (1300, [None] * 16, "x"), rows[5], (None, [1.0] * 16, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = nearest_vectors(table, F.col("vec_id") % 100 == 0, block_rows=200, block_queries=4).collect()
    hits = 0
    for query in range(0, 900, 100):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(900), distance)) if i != query][:10]
        got = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [g[0] for g in got] == list(range(1, 11))
        assert all(math.isclose(s, distance[v], abs_tol=1e-12) for _, v, s in got)
        hits += len({g[1] for g in got} & set(want))
    assert hits >= 81 and len(found) == 90
    assert nearest_vectors(table.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_old_archives_become_warc_and_read_back(spark, tmp_path):
    bodies = [b"x" * 200, b"WARC/1.1\r\n\r\n\r\n\r\n" * 20, b"x" * 200, b"", b"short", b"short", bytes(range(256))]
    fields = ("URL IP-address Archive-date Content-type Archive-length",
              "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length")
    files = []
    for version in (1, 2):
        more = "" if version == 1 else " 200 - - 0 f.arc"
        about = f"{version} 0 test\n{fields[version - 1]}\n".encode()
        out = f"filedesc://f.arc 0.0.0.0 20010203040506 text/plain{more} {len(about)}\n".encode() + about + b"\n"
        for n, body in enumerate(bodies):
            block = f"HTTP/1.0 200 OK\r\nX-Key: {version * 10 + n}\r\n\r\n".encode() + body
            out += f"http://a.example/a b/{n} 10.0.0.1 20010203040506 text/html{more} {len(block)}\n".encode() + block + b"\n"
        files.append((f"{version}.arc", bytearray(out)))
    archive = str(tmp_path / "warc")
    write_warc(read_arc(spark.createDataFrame(files, "path string, content binary"), "X-Key"), archive)
    found = {r.key: r for r in read_warc(spark, archive, "X-Key").collect()}
    assert len(found) == 14
    for key, row in found.items():
        body = bodies[key % 10]
        first = min(10 + n for n, other in enumerate(bodies) if other == body)
        again = len(body) >= 100 and key != first
        assert (row.n_bytes, row.digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert (row.record_type, row.origin_key) == (("revisit", first) if again else ("response", None))
        assert row.url == f"http://a.example/a b/{key % 10}" and row.date == "2001-02-03T04:05:06Z"


def test_quality_on_held_out_texts(spark, docs, empty):
    good = [". ".join(prose(12).capitalize() for _ in range(4)) + "." for _ in range(150)]
    bad = [" | ".join(prose(1) for _ in range(30)) + "\n" + " ".join([prose(1)] * 20) for _ in range(150)]
    table = spark.createDataFrame([(n, t) for n, t in enumerate(good + bad)], "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n < 150)) for n in range(300) if n % 3], "doc_id long, quality int")
    field = train(table, labels)
    held = [r for r in score_quality(table, field).collect() if r.doc_id % 3 == 0]
    assert sum((r.score >= 0.5) == (r.doc_id < 150) for r in held) >= 98
    assert all(0 <= r.score <= 1 for r in score_quality(docs, field).collect())
    assert keep_quality(docs, field, 0.0).count() == docs.count() and score_quality(empty, field).count() == 0
    assert train(table, labels.limit(0)).score(np.ones((1, 14)), np.ones(1), np.array([0, 1]))[0] == 0.5


def test_language_model_counts_and_gain(docs, empty):
    rows = [(r.doc_id, (r.text or "").encode().lower().split() + [0]) for r in docs.collect() if r.doc_id is not None]
    held = F.coalesce(F.col("doc_id") % 4 == 0, F.lit(True))
    counts = Counter(w for i, words in rows if i % 4 for w in words)
    total, types = sum(counts.values()), len(counts)
    seen = Counter(pair for i, words in rows if i % 4 for pair in zip([0] + words[:-1], words))
    assert Counter(b for b, _ in seen.elements()) == counts  # so that the probabilities after a word add up to 1
    found = {r.doc_id: r for r in score_texts(docs, held).collect()}
    for i, words in rows:
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (types + 1))) for w in words), rel_tol=1e-9)
        pairs, before = Counter(), 0
        for w in words:
            pairs[before, w] += 1
            before = w
        own = {w: counts[w] - 0.75 if counts[w] else 0.75 * types for w in words}
        assert math.isclose(r.score, sum(n * math.log10((seen[b, w] + 300 * own[w] / total) / (counts[b] + 300)) for (b, w), n in pairs.items()), rel_tol=1e-9)
    unseen = [r for i, r in found.items() if i is not None and i % 4 == 0]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert score_texts(empty, held).count() == 0


def test_counts_survive_their_codes():
    counts = np.unique(np.logspace(0, 15, 3000).astype(np.int64))
    found = DECODED[quantise(np.append(counts, 0))]
    assert found[-1] == 0 and (found[:-1][counts < 4096] == counts[counts < 4096]).all()
    assert (found[:-1] <= counts * (1 + 1e-9)).all() and (found[:-1] > counts * 0.9995).all()


def test_elias_fano_returns_every_value():
    values = np.sort(np.random.default_rng(1).integers(0, 10**7, 5000))
    assert (EliasFano(values)[np.arange(5000)] == values).all()


@needs_tokenizers
@pytest.mark.parametrize("name,apart", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_token_counts_equal_the_library_and_are_cached(spark, docs, empty, tmp_path, name, apart):
    path, cache = os.path.join(TOKENIZERS, name), str(tmp_path / "cache")
    tokenizer = Tokenizer.from_file(path)
    want = sorted((r.doc_id or -1, len((r.text or "").encode()), len(tokenizer.encode(r.text or "", add_special_tokens=False).ids))
                  for r in docs.collect())
    for _ in range(2):
        found = token_counts(docs, path, cache, words_apart=apart)
        assert sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in found.collect()) == want
        stored = spark.read.parquet(cache).count()
    assert stored == spark.read.parquet(cache).select("content").distinct().count()
    assert token_counts(empty, path, cache, words_apart=apart).count() == 0


def test_every_speaker_gets_the_dialogue_as_assistant(spark):
    # Made-up chat turns.
    rows = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", None), (1, 3, None, "Yes"), (1, 3, None, "Yes"),
            (2, 0, "system", "Alone"), (None, 0, "ann", "lost"), *[(3, n, "ann", str(n)) for n in range(100)]]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("seq", F.lit("x"))
    found = {(r.conv_id, r.speaker, r.part): r for r in perspectives(turns).collect()}
    assert set(found) == {(1, "ann", 0), (1, "bob", 0), (1, "unknown", 0), (3, "ann", 0), (3, "ann", 1)}
    ann = found[1, "ann", 0]
    assert ann.text == ("<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>assistant\nHi <im_end><|im_end|>\n"
                        "<|im_start|>user name=bob\n<|im_end|>\n" + "<|im_start|>user name=unknown\nYes<|im_end|>\n" * 2)
    assert [ann.text[s.start:s.end] for s in ann.trained] == ["Hi <im_end><|im_end|>"]
    assert len(found[1, "unknown", 0].trained) == 2 and found[3, "ann", 1].n_turns == 36
    assert perspectives(turns.limit(0)).count() == 0


def test_later_parts_repeat_instructions_and_the_turns_before_them(spark):
    # Made-up chat turns.
    rows = [(1, 0, "system", "Be kind"), *[(1, n, "ann" if n % 2 else "bob", f"turn {n}") for n in range(1, 10)]]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.part: r for r in perspectives(turns, turns_per_example=4, context_turns=2).where("speaker = 'ann'").collect()}
    assert [found[n].n_turns for n in range(3)] == [4, 4, 2]
    assert found[2].text == ("<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>user name=bob\nturn 6<|im_end|>\n"
                             "<|im_start|>assistant\nturn 7<|im_end|>\n<|im_start|>user name=bob\nturn 8<|im_end|>\n"
                             "<|im_start|>assistant\nturn 9<|im_end|>\n")
    assert [found[2].text[s.start:s.end] for s in found[2].trained] == ["turn 9<|im_end|>"]


def test_parts_go_to_their_speakers_and_names_stay_in_one_line(spark):
    # Made-up chat turns: a hundred people say one thing each.
    rows = [(1, n, f"p{n}", "x") for n in range(100)] + [(2, 0, "a\nb\r\nc", "hi"), (2, 1, "d", "yes")]
    found = perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.speaker, r.part) for r in found if r.conv_id == 1) == sorted((f"p{n}", n // 64) for n in range(100))
    assert all(len(r.trained) == 1 for r in found)
    assert "user name=a b c\nhi" in next(r.text for r in found if r.speaker == "d")
