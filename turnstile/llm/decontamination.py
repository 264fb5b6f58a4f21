"""Benchmark items inside documents, also when their numbers, names or units were changed.

Texts become templates: numbers, names, and units after a number turn into typed
placeholders, and everything else is compared without case and punctuation. A
capitalised word that opens a sentence may be a name or not, so it is tried as both. Every item is cut into short windows of template words, which a
hash join finds in the documents. Windows that lie close to where the item would
put them are taken together, so a word more, less or other doesn't hide the rest.
They must also agree on their slots: one value of the item always stands for one
value in the document.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.words import find_words, mix, slices, text_bytes, windows
from turnstile.session import work_folder

WINDOW = 8
SLICE_BYTES = 1 << 20  # small enough for the processor's cache
LEAST_WORDS = 5
LEAST_LITERAL = 4  # in an item, to tell it from any row of numbers
SHORT = range(2 * LEAST_WORDS + 1, 2 * WINDOW + 1)  # with one word changed, such a text may have room for small windows only
FILTER_BITS = 1 << 24
UNITS = ("mm cm m km in ft yd mi g kg mg lb oz t ml l cl s sec min h hr hours minutes seconds days weeks months years "
         "meters metres miles feet inches grams kilograms pounds ounces liters litres dollars euros cents percent usd eur "
         "kmh mph hz khz mhz ghz kb mb gb tb w kw v a j kj cal kcal c f k")
NUMBER, NAME, UNIT = (np.uint64(x) for x in (11, 12, 13))

_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in ".!?:"]] = True


def _hashes(words: str) -> np.ndarray:
    return find_words(*text_bytes(pa.array([words]))).hashes


UNIT_HASHES = np.sort(_hashes(UNITS))


def templates(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(template word, value, bounds): the value is 0 for a literal word, else an odd hash of what the placeholder stands for.

    A word that may be a name, as it opens a sentence, is a literal word with an even hash.
    """
    data, offsets = text_bytes(column)
    data = data.copy()
    # Accented capitals of the Latin-1 range are two bytes, the second in 0x80-0x9E; their small forms lie 0x20 higher.
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    capital = (data >= 65) & (data <= 90)
    capital[accented - 1] = True
    data[accented] += 0x20
    digit = _DIGIT[data]
    inside = np.zeros(len(data), bool)  # a point or comma between two digits belongs to the number
    inside[1:-1] = digit[:-2] & digit[2:] & ((data[1:-1] == 44) | (data[1:-1] == 46))
    capitals = np.concatenate([[0], np.cumsum(capital)])
    stop = np.concatenate([[0], np.cumsum(_STOP[data] & ~inside)])
    letters = np.concatenate([[0], np.cumsum(_LETTER[data])])
    data[~(_LETTER[data] | digit | inside)] = 32
    words = find_words(data, offsets)
    if not len(words.hashes):
        return words.hashes, words.hashes, words.bounds
    opens = np.zeros(len(words.hashes), bool)
    opens[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
    sentence = opens.copy()
    sentence[1:] |= stop[words.begin[1:]] > stop[words.end[:-1]]
    number = letters[words.end] == letters[words.begin]
    unit = np.zeros(len(number), bool)
    after = np.flatnonzero(number[:-1] & ~opens[1:]) + 1
    unit[after] = np.isin(words.hashes[after], UNIT_HASHES)
    # One capital at the front; a text all in capitals has no names to tell.
    name = capital[words.begin] & (capitals[words.end] - capitals[words.begin] == 1) & (words.end - words.begin > 2)
    name &= ~unit
    maybe = name & sentence
    name &= ~sentence
    kind = np.where(number, NUMBER, np.where(unit, UNIT, np.where(name, NAME, words.hashes)))
    # A name of several words is one slot.
    first = np.ones(len(name), bool)
    first[1:] = ~(name[1:] & name[:-1])
    at = np.flatnonzero(first)
    value = np.add.reduceat(np.where(number | unit | name, words.hashes, np.uint64(0)), at)
    value = np.where((number | unit | name)[at], value | np.uint64(1), np.where(maybe[at], words.hashes[at] & ~np.uint64(1), np.uint64(0)))
    before = np.concatenate([[0], np.cumsum(first)])
    return kind[at], value, before[words.bounds]


def _count(marks: np.ndarray, at: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """How many of the `size` words from each position on are marked."""
    total = np.concatenate([[0], np.cumsum(marks)])
    return total[at + size] - total[at]


def template_windows(kind: np.ndarray, value: np.ndarray, bounds: np.ndarray, size: int,
                     item: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, position) of every window, and how many words of each text can be found by them.

    A window with words that may be names comes twice, once with them as names.
    One with few literal words says little, and one without any says nothing. An
    item's windows are still keyed by their template if they hold LEAST_LITERAL
    literal words together; those that say nothing are then left out, with the
    words that only they hold. Otherwise such windows are keyed by their exact
    words. A text that is no item has all these keys.
    """
    slot = value & np.uint64(1) == 1
    maybe = ~slot & (value != 0)
    plain, at = windows(kind, bounds, size)
    named, _ = windows(np.where(maybe, NAME, kind), bounds, size)
    exact = mix(windows(np.where(slot, value, kind), bounds, size)[0])
    most, least = _count(~slot, at, size), _count(~slot & ~maybe, at, size)
    some, length = _count(maybe, at, size) > 0, np.diff(bounds)
    if item:
        text = np.searchsorted(bounds, at, "right") - 1
        telling = (2 * most >= size) | (least > 0)
        ends = np.bincount(at[telling], minlength=len(kind) + 1) - np.bincount(at[telling] + size, minlength=len(kind) + 1)
        held = np.cumsum(ends)[:-1] > 0
        enough = _count(held & ~slot, bounds[:-1], length) >= LEAST_LITERAL
        length = np.where(enough, _count(held, bounds[:-1], length), length)
        by_template = (2 * most >= size) | telling & enough[text]
        picks = [by_template, some & ((2 * least >= size) | telling & enough[text]), ~by_template & ~enough[text]]
    else:
        picks = [np.ones(len(at), bool), some, 2 * most < size]
    return (np.concatenate([key[pick] for key, pick in zip((plain, named, exact), picks)]),
            np.concatenate([at[pick] for pick in picks]), length)


def _window_table(texts: DataFrame, sizes: list[int], wanted: np.ndarray | None) -> DataFrame:
    """(id, row, n_words, size, key, at, slots) of the windows of all texts; with `wanted`, of those whose bit is set there.

    Without `wanted`, a text's only windows are those of the size that suits its length.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                kind, value, bounds = templates(part.column("text"))
                length = np.diff(bounds)
                suits = np.where((length >= SHORT.start) & (length < SHORT.stop), LEAST_WORDS, np.minimum(length, WINDOW))
                for size in sizes:
                    key, at, n_words = template_windows(kind, value, bounds, size, wanted is None)
                    text = np.searchsorted(bounds, at, "right") - 1
                    if wanted is None:
                        keep = suits[text] == size
                    else:
                        bit = key % np.uint64(FILTER_BITS)
                        keep = (wanted[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
                    key, at, text = key[keep], at[keep], text[keep]
                    slots = value[(at[:, None] + np.arange(size)).ravel()].view(np.int64)
                    yield pa.RecordBatch.from_arrays([
                        part.column("id").take(pa.array(text)), part.column("row").take(pa.array(text)), pa.array(n_words[text]), pa.array(np.full(len(at), size)),
                        pa.array(key.view(np.int64)), pa.array(at - bounds[text]),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * size), pa.array(slots))],
                        ["id", "row", "n_words", "size", "key", "at", "slots"])

    return texts.withColumn("row", F.monotonically_increasing_id()) \
        .mapInArrow(cut, "id long, row long, n_words long, size long, key long, at long, slots array<long>")


def _key_filter(items: DataFrame) -> np.ndarray:
    """A bit map of fixed size (2 MB) in which the bit of every benchmark key is set."""
    bit = F.pmod(F.col("key"), F.lit(FILTER_BITS))
    # pmod of the signed key equals the unsigned remainder, as the size is a power of two.
    rows = items.groupBy(F.shiftright(bit, 6).alias("word")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, CAST(pmod(key, 64) AS INT))")).alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return out.view(np.uint64)


def _relate(known: dict[int, int], pairs: list[tuple[int, int]], names: set[int]) -> dict[int, int] | None:
    """`known` with the (item value, document value) pairs added, or None if an item value would stand for two.

    A word that only opens sentences and stays as it is may be no name, and then says nothing about its other places.
    """
    known = dict(known)
    for old, new in pairs:
        old, new = old | 1, new | 1
        if (old != new or old in names) and known.setdefault(old, new) != new:
            return None
    return known


def _best_copy(hits: list[tuple[int, int, list[int], list[int]]], size: int, n_words: int) -> tuple[int, float, int]:
    """(at, coverage, changed slots) of the fullest copy of an item among its (at, place, slots, here) windows in a text."""
    offsets = defaultdict(dict)
    for at, place, slots, here in hits:
        offsets[place - at][at] = [(old, new) for old, new in zip(slots, here) if old and new]
    names = {old for _, _, slots, _ in hits for old in slots if old & 1}
    places, used, best = sorted(offsets), set(), (0, 0.0, 0)
    for main in sorted(offsets, key=lambda x: (-len(offsets[x]), x)):
        if main in used:
            continue
        # Two copies one after the other are a whole item apart, so half an item keeps them separate.
        near = places[bisect_left(places, main - n_words // 2):bisect_right(places, main + n_words // 2)]
        near = sorted(set(near) - used, key=lambda x: (x != main, -len(offsets[x]), abs(x - main), x))
        values, begins = {}, {}
        for offset in near:
            fresh = {at: pairs for at, pairs in offsets[offset].items() if at not in begins}
            related = _relate(values, [pair for pairs in fresh.values() for pair in pairs], names)
            if related is not None:
                values = related
                begins |= dict.fromkeys(fresh, offset)
        used.update(near)
        if begins:
            share = len({at + k for at in begins for k in range(size)}) / n_words
            changed = sum(old != new for old, new in values.items())
            best = max(best, (begins[min(begins)], share, changed), key=lambda x: (x[1], -x[0]))
    return best


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text", coverage: float = 0.6) -> DataFrame:
    """(doc_id, item_id, at, coverage, changed_slots) for every benchmark item that a document holds.

    A document holds an item if at least the share `coverage` of the item's words
    lie in it, in windows near each other and with consistent slots. `at` is the
    template word where the item would begin, and changed_slots counts the
    item's numbers, names and units that have other values in the document (0:
    a plain copy). In a text all in capitals names can't be told from other
    words, so only items without names are found there.

    Items of fewer than five words can't be told from ordinary phrases and match
    nothing, nor do null or empty texts. Rows without an id can't be reported.
    Rows that repeat an id are looked at one by one and reported once. Other
    input columns are ignored.
    """
    def fullest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(r["doc_id"], r["item_id"], *_best_copy([tuple(h.values()) for h in r["hits"]], r["size"], r["n_words"]))
                    for r in batch.to_pylist()]
            columns = list(zip(*[r for r in rows if r[3] >= coverage])) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.float64(), pa.int32()])],
                ["doc_id", "item_id", "at", "coverage", "changed_slots"])

    sizes = list(range(LEAST_WORDS, WINDOW + 1))
    items = _window_table(benchmark.where(F.col(item_col).isNotNull())
                          .select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("text")), sizes, None)
    found = _window_table(docs.where(F.col(id_col).isNotNull())
                          .select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")),
                          [r["size"] for r in items.select("size").distinct().orderBy("size").collect()], _key_filter(items))
    hits = found.select(F.col("id").alias("doc_id"), F.col("row").alias("doc_row"), "size", "key", F.col("at").alias("place"),
                        F.col("slots").alias("here")) \
        .join(items.withColumnRenamed("id", "item_id"), ["size", "key"])
    copies = hits.groupBy("doc_id", "doc_row", "item_id", "row", "size", "n_words") \
        .agg(F.collect_list(F.struct("at", "place", "slots", "here")).alias("hits")) \
        .where(F.size("hits") * F.col("size") >= coverage * F.col("n_words")) \
        .mapInArrow(fullest, "doc_id long, item_id long, at long, coverage double, changed_slots int")
    return copies.groupBy("doc_id", "item_id") \
        .agg(F.max_by(F.struct("at", "coverage", "changed_slots"), F.struct("coverage", -F.col("at"))).alias("best")) \
        .select("doc_id", "item_id", "best.*")


def benchmark_leaks_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return benchmark_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of `docs` that hold no benchmark item, with all their columns; rows without an id all stay."""
    spark, table = docs.sparkSession, work_folder(docs.sparkSession, "benchmark-leaks")
    benchmark_leaks(docs, benchmark, id_col, **options).select("doc_id").distinct().write.parquet(table)
    leaks = spark.read.schema("doc_id long").parquet(table)  # its size is known now: if it is small, the documents stay where they are
    return docs.join(leaks, docs[id_col] == leaks["doc_id"], "left_anti")
