"""Phrases that occur more often than their parts would by chance.

Words and pairs of neighbours are counted first, since a phrase is never more frequent than they are.
Then every word starts a suffix that ends before the next rare word or pair, or after ``longest``
words.  Pointers to the
suffixes are routed by their leading words, so that all occurrences of a phrase meet in one group,
and each group is sorted by a three-way quicksort, word by word: the part equal to the pivot is one
phrase, its size is the phrase's count, and it is sorted on by the next word.  Parts that hold fewer
suffixes than a phrase needs are left at once.

Suffixes travel packed: a row holds those of one batch and route, equal ones counted together, with
the words they use.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from formwright.session import reliable_checkpoint, ship_package

#: Suffixes that a group should hold, and the most that one group sorts.
GROUP, MOST = 500_000, 3_000_000
#: Bytes of text whose suffixes are packed together.
TOGETHER = 6 << 20
#: Capital letters become small; what ends a piece becomes a comma, which no word holds.
_READ = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz ,,,,,,,,,")
#: Bits of the filter that tells frequent words: 8 MB, however many words there are.
FILTER_BITS = 1 << 26
PACKED = "lang string, lead int, route int, n long, words binary, suffixes binary, counts binary"
PHRASES = "lang string, phrase string, size int, n long"


class _Words(dict):
    """Numbers of words from 1 on, in order of appearance; 0 ends a piece, and so does a rare word.

    Rare are the words whose bit is not set in the filter.  A few others may share the bit of a
    frequent word; they are sorted out later."""

    def __init__(self, lang: str = "", frequent: np.ndarray | None = None):
        self[b","] = 0
        self.listed = [b""]
        self._seed, self._frequent = crc32(lang.encode() + b" "), frequent

    def __missing__(self, word: bytes) -> int:
        if self._frequent is not None:
            bit = crc32(word, self._seed) % FILTER_BITS
            if not self._frequent[bit >> 5] >> (bit & 31) & 1:
                self[word] = 0
                return 0
        number = self[word] = len(self.listed)
        self.listed.append(word)
        return number


def _word_numbers(texts: list[str], words: _Words) -> Iterator[np.ndarray]:
    data = b",".join(text.encode().translate(_READ) for text in texts)
    at = 0
    while at < len(data):
        end = data.find(b" ", at + TOGETHER)
        end = len(data) if end < 0 else end
        found = data[at:end].replace(b",", b" , ").split(b" ")
        yield np.fromiter((words[word] for word in found if word), np.uint32)
        at = end


def _pair_bits(words: _Words, lang: str, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The filter's bit of each pair of neighbours."""
    seed = crc32(lang.encode())
    hashes = np.fromiter((crc32(word, seed) for word in words.listed), np.uint64, len(words.listed))
    mixed = (hashes[first] * np.uint64(0x9E3779B97F4A7C15) ^ hashes[second]) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(32)) % np.uint64(FILTER_BITS)


def _suffixes(texts: list[str], words: _Words, longest: int, lang: str = "", pairs: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """Word numbers of every suffix of every piece, cut to ``longest`` words and filled up with 0.

    With a filter of frequent ``pairs``, a suffix also ends between two words that are a rare pair."""
    rest = np.zeros(0, np.uint32)
    numbers = _word_numbers(texts, words)
    while rest is not None:
        new = next(numbers, None)
        flow = np.concatenate([rest, np.zeros(longest - 1, np.uint32) if new is None else new])
        starts = np.flatnonzero(flow[:max(0, len(flow) - longest + 1)])
        rows = np.zeros((len(starts), longest), np.uint32)
        inside = np.ones(len(starts), bool)
        if pairs is not None:
            bits = _pair_bits(words, lang, flow[:-1], flow[1:])
            joined = np.append(pairs[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1, 0).astype(bool)
        for k in range(longest):
            word = flow[starts + k]
            inside &= word > 0
            if k and pairs is not None:
                inside &= joined[starts + k - 1]
            rows[:, k] = word * inside
        yield rows
        rest = None if new is None else flow[max(0, len(flow) - longest + 1):]


def _pack(lang: str, rows: np.ndarray, counts: np.ndarray, words: list[bytes], lead: int, routes: int) -> Iterator[tuple]:
    """Rows of ``PACKED``: the suffixes by route, which their first ``lead`` words decide."""
    if not len(rows):
        return
    hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
    mixed = np.zeros(len(rows), np.uint64)
    for k in range(rows.shape[1]):
        mixed = (mixed ^ hashes[rows[:, k]]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        if k == lead - 1:
            route = (mixed >> np.uint64(7)) % np.uint64(routes)
    bits = np.uint64(64 - routes.bit_length())
    order = np.argsort(route << bits | mixed >> np.uint64(64) - bits)
    rows, counts, route = rows[order], counts[order], route[order]
    new = np.append(True, (rows[1:] != rows[:-1]).any(axis=1))  # equal suffixes stand side by side
    firsts = np.flatnonzero(new)
    rows, counts, route = rows[firsts], np.add.reduceat(counts, firsts), route[firsts]
    edges = np.append(np.flatnonzero(np.append(True, route[1:] != route[:-1])), len(rows))
    most = 65_535 // rows.shape[1]  # so that 16 bits are enough for the numbers of their words
    for start, end in ((at, min(at + most, b)) for a, b in zip(edges, edges[1:]) for at in range(a, b, most)):
        used, own = np.unique(np.append(np.uint32(0), rows[start:end]), return_inverse=True)
        yield (lang, lead, int(route[start]), int(counts[start:end].sum()), b" ".join([words[i] for i in used[1:]]),
               own[1:].astype(np.uint16).tobytes(), counts[start:end].tobytes())


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(values, types[kind]) for values, (_, kind) in zip(columns, fields)],
                                      names=[name for name, _ in fields])


def _unpack(table, numbers: _Words) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes and counts of packed rows, with word numbers of their own."""
    rows, counts = [], []
    for words, suffixes, n in zip(*(table.column(name).to_pylist() for name in ("words", "suffixes", "counts"))):
        own = np.array([0, *(numbers[word] for word in words.split(b" "))], np.uint32)
        counts.append(np.frombuffer(n, np.int64))
        rows.append(own[np.frombuffer(suffixes, np.uint16)].reshape(len(counts[-1]), -1))
    return np.concatenate(rows), np.concatenate(counts)


def frequent_prefixes(rows: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Every prefix that occurs ``least`` times or more: a row that has it, its words, its count."""
    parts = [(np.arange(len(rows)), 0)]
    while parts:
        pointers, depth = parts.pop()
        keys = rows[pointers, depth]
        pivot = keys[len(keys) // 2]
        equal = keys == pivot
        for side in (keys < pivot, keys > pivot):
            part = pointers[side]
            if len(part) and counts[part].sum() >= least:
                parts.append((part, depth))
        part = pointers[equal]
        n = int(counts[part].sum())
        if pivot and n >= least:
            yield int(part[0]), depth + 1, n
            if depth + 1 < rows.shape[1]:
                parts.append((part, depth + 1))


def _sort_group(least: int):
    def sort(table: pa.Table) -> pa.Table:
        numbers = _Words()
        rows, counts = _unpack(table, numbers)
        lang, lead = table.column("lang")[0].as_py(), table.column("lead")[0].as_py()
        found = [(lang, b" ".join([numbers.listed[i] for i in rows[row, :size]]).decode(), size, n)
                 for row, size, n in frequent_prefixes(rows, counts, least) if size >= lead]
        return pa.Table.from_batches([_batch(found, PHRASES)])

    return sort


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each batch holds each word, by language."""
    for batch in batches:
        for lang, texts in _by_lang(batch):
            words, counts = _Words(), np.zeros(1, np.int64)
            for numbers in _word_numbers(texts, words):
                counts = np.pad(counts, (0, len(words.listed) - len(counts))) + np.bincount(numbers, minlength=len(words.listed))
            n = len(counts) - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n, pa.string()), pa.array(words.listed[1:n + 1], pa.binary()).cast(pa.string()),
                 pa.array(np.ones(n), pa.int32()), pa.array(counts[1:])], names=["lang", "phrase", "size", "n"])


def _by_lang(batch: pa.RecordBatch) -> Iterator[tuple[str, list[str]]]:
    found: dict[str, list[str]] = {}
    for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
        found.setdefault(lang, []).append(text)
    yield from found.items()


def _word_filter(words: DataFrame) -> np.ndarray:
    """A bit for every frequent word; the table that reaches the driver has ``FILTER_BITS`` bits at most."""
    bit = F.crc32(F.concat_ws(" ", "lang", "phrase").cast("binary")) % FILTER_BITS
    found = words.select(bit.alias("bit")).groupBy(F.shiftright("bit", 5).alias("place")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 31 as int))")).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 32, np.uint32)
    bits[found.column("place").to_numpy()] = found.column("bits").to_numpy().astype(np.uint32)
    return bits


#: The filter of pairs is counted in so many slots of 65,536 bits.
SLOTS = FILTER_BITS >> 16


def _count_pairs(frequent) -> Callable:
    """How many pairs of frequent neighbours fall on each bit of the filter, for each batch by slot."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, texts in _by_lang(batch):
                words = _Words(lang, frequent.value)
                for rows in _suffixes(texts, words, 2):
                    rows = rows[rows[:, 1] > 0]
                    bits, counts = np.unique(_pair_bits(words, lang, rows[:, 0], rows[:, 1]), return_counts=True)
                    edges = np.searchsorted(bits, np.arange(SLOTS + 1, dtype=np.uint64) << np.uint64(16))
                    places, counts = (bits & np.uint64(0xFFFF)).astype(np.uint16), counts.astype(np.uint32)
                    yield _batch([(slot, places[a:b].tobytes(), counts[a:b].tobytes())
                                  for slot, (a, b) in enumerate(zip(edges, edges[1:])) if a < b], "slot int, places binary, counts binary")

    return count


def _frequent_bits(least: int) -> Callable:
    """Add up the counts of each slot, whose rows stand side by side, and keep a bit for each large sum."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot, sums = None, np.zeros(1 << 16, np.int64)
        done = lambda: _batch([(slot, np.packbits(sums >= least, bitorder="little").tobytes())], "slot int, bits binary")
        for batch in batches:
            for own, places, counts in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if own != slot:
                    if slot is not None:
                        yield done()
                    slot, sums = own, np.zeros(1 << 16, np.int64)
                sums[np.frombuffer(places, np.uint16)] += np.frombuffer(counts, np.uint32)
        if slot is not None:
            yield done()

    return add


def _pair_filter(texts: DataFrame, frequent, least: int) -> np.ndarray:
    """A bit for every frequent pair, as bytes; like the filter of words it has ``FILTER_BITS`` bits at most."""
    counted = texts.mapInArrow(_count_pairs(frequent), "slot int, places binary, counts binary")
    found = counted.repartition("slot").sortWithinPartitions("slot").mapInArrow(_frequent_bits(least), "slot int, bits binary")
    bits = np.zeros((SLOTS, 1 << 13), np.uint8)
    for row in found.collect():
        bits[row["slot"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases that are as long as the lead, for each packed row by itself."""
    for batch in batches:
        for at in range(len(batch)):
            row = batch.slice(at, 1)
            numbers = _Words()
            rows, counts = _unpack(row, numbers)
            lang, lead = row.column("lang")[0].as_py(), row.column("lead")[0].as_py()
            whole = rows[:, lead - 1] > 0
            heads, own = np.unique(rows[whole, :lead], axis=0, return_inverse=True)
            sums = np.zeros(len(heads), np.int64)
            np.add.at(sums, own.ravel(), counts[whole])
            yield _batch([(lang, b" ".join([numbers.listed[i] for i in head]).decode(), lead, int(n))
                          for head, n in zip(heads, sums)], PHRASES)


def count_phrases(docs: DataFrame, least: int = 100, longest: int = 5, text_col: str = "text", lang_col: str = "lang",
                  group: int = GROUP, most: int = MOST) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words with ``least`` occurrences or more, and all words by language.

    Returns ``lang, phrase, size, n`` and ``lang, n``.  The number of routes follows the number of
    words.  A route that still holds more than ``most`` suffixes (a very frequent pair of words) is
    divided by one more leading word, and its phrases that are no longer than the lead are summed."""
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_col).cast("string").alias("text")).where("text is not null")
    every = reliable_checkpoint(texts.mapInArrow(_count_words, PHRASES).groupBy("lang", "phrase").agg(
        F.first("size").alias("size"), F.sum("n").alias("n")))
    totals, single = every.groupBy("lang").agg(F.sum("n").alias("n")), every.where(F.col("n") >= least)
    if longest < 2:
        return single, totals
    frequent = spark.sparkContext.broadcast(_word_filter(single))
    pairs = spark.sparkContext.broadcast(_pair_filter(texts, frequent, least))
    routes = 1 + (single.agg(F.sum("n")).first()[0] or 0) // group

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, some in _by_lang(batch):
                words = _Words(lang, frequent.value)
                for rows in _suffixes(some, words, longest, lang, pairs.value):
                    rows = rows[rows[:, 1] > 0]
                    yield _batch(list(_pack(lang, rows, np.ones(len(rows), np.int64), words.listed, 2, routes)), PACKED)

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1)
                numbers = _Words()
                rows, counts = _unpack(row, numbers)
                lead = row.column("lead")[0].as_py()
                more = rows[:, lead] > 0
                yield _batch(list(_pack(row.column("lang")[0].as_py(), rows[more], counts[more], numbers.listed, lead + 1,
                                        routes)), PACKED)

    packed = reliable_checkpoint(texts.mapInArrow(route, PACKED))
    key, found = ["lang", "lead", "route"], [single]
    while True:
        sizes = packed.groupBy(*key).agg(F.sum("n").alias("held"))
        crowded = reliable_checkpoint(sizes.where(F.col("held") > most).select(*key))
        small = packed.join(crowded, key, "left_anti")
        found.append(small.groupBy(*key).applyInArrow(_sort_group(least), PHRASES))
        if crowded.isEmpty():
            break
        hot = packed.join(crowded, key, "left_semi")
        heads = hot.mapInArrow(_leading, PHRASES).groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
        found.append(heads.where(F.col("n") >= least))
        hot = hot.where(F.col("lead") < longest)
        packed = reliable_checkpoint(hot.mapInArrow(divide, PACKED))
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.unionByName(more)
    return reliable_checkpoint(phrases), totals


def mine_collocations(docs: DataFrame, best: int = 2000, least: int = 100, longest: int = 5, cover: int = 100,
                      **options) -> DataFrame:
    """The ``best`` phrases of each language by how far they exceed chance.

    Returns ``lang, rank, phrase, a, l, r, n, score``.  A phrase of two words or more that occurs
    ``a`` times is cut in two; its parts occur ``l`` and ``r`` times among ``n`` words, and the cut
    with the lowest ``1000 a n / (l r)`` counts.  Phrases inside a longer one that occurs at least
    ``cover`` percent as often are left out.  Words are what stands between spaces and tabs, in
    small letters; punctuation and line ends separate phrases.  A null language is ``und``; null and
    empty texts hold no words; repeated rows count as often as they occur."""
    phrases, totals = count_phrases(docs, least, longest, **options)
    long = phrases.where("size > 1")
    cuts = long.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).withColumn(
        "left", F.expr("substring_index(phrase, ' ', k)")).withColumn("right", F.expr("substring_index(phrase, ' ', k - size)"))
    part = lambda side, n: phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(n))
    scored = cuts.withColumnRenamed("n", "a").join(part("left", "l"), ["lang", "left"]).join(
        part("right", "r"), ["lang", "right"]).join(totals, "lang").withColumn(
        # Products pass 64 bits, so they are decimals; the quotient is a whole number again.
        "score", F.expr("cast(a * 1000 as decimal(19, 0)) * cast(n as decimal(18, 0)) div "
                        "(cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))"))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.where("size > 2").select(
        "lang", "n", "size", F.split("phrase", " ").alias("words"), F.explode(F.expr("sequence(2, size - 1)")).alias("part")
    ).select("lang", "n", "words", "part", F.explode(F.expr("sequence(1, size - part + 1)")).alias("start")).select(
        "lang", "n", F.array_join(F.slice("words", F.col("start"), F.col("part")), " ").alias("phrase"))
    covered = inner.groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    kept = lowest.join(covered, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (F.col("around") * 100 < F.col("a") * cover)).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Ranked within parts of a language first, so that no task sorts all its phrases.
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*order)
    some = kept.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= best)
    whole = Window.partitionBy("lang").orderBy(*order)
    return some.withColumn("rank", F.row_number().over(whole)).where(F.col("rank") <= best).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
