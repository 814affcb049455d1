"""Phrases whose words stand together more often than apart, per language.

Only the longest windows are counted: every word with the words that follow
it in its piece of text, padded where the piece ends. A ROLLUP over the
window's columns sums them to the counts of all shorter phrases.

A phrase of the wanted frequency has no rarer phrase in it. Frequent words,
pairs and so on up to phrases one word shorter than the window are therefore
found first, each among those whose parts are frequent. A window is padded
from where it stops being a frequent phrase, which leaves few distinct ones
and changes no count that is used. Frequent phrases are counted by 64-bit
keys and sent to the tasks as bit sets of bounded size; a wrong positive
there only leaves a window longer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulage.llm.scratch import stored

#: Piece ends become a byte that UTF-8 never has, tabs become spaces.
ENDS = b".,;:!?\n\x0b\x0c\r"
END = b"\xff"
SPACED = bytes.maketrans(ENDS + b"\t", END * len(ENDS) + b" ")
#: Bytes of text that a task counts at once.
AT_ONCE = 1 << 22
#: Bits of a bit set per key, and the binary logarithm of the most bits it gets (16 MB).
BITS_PER_KEY, MOST_BITS = 16, 27
#: Parts of a language that are ranked on their own first.
PARTS = 64


class Words:
    """The words of some texts in order: ``keys`` are 64-bit and differ by language; 0 ends a piece."""

    def __init__(self, rows: list[tuple[str, bytes]]):
        self.words: list[bytes] = []
        keys, starts = [np.zeros(0, np.uint64)], []
        for lang, text in rows:
            starts.append(len(self.words))
            words = text.lower().translate(SPACED).replace(END, b" " + END + b" ").split()
            words.append(END)
            seed = xxhash.xxh3_64_intdigest(lang.encode("utf-8", "surrogatepass"))
            found = np.fromiter(map(xxhash.xxh3_64_intdigest, words, repeat(seed)), np.uint64, len(words))
            found[found == found[-1]] = 0
            keys.append(found)
            self.words += words
        self.keys = np.concatenate(keys)
        self.langs = [lang for lang, _ in rows]
        self.starts = np.array(starts, np.int64)

    def lang_at(self, place: np.ndarray) -> list[str]:
        return [self.langs[i] for i in np.searchsorted(self.starts, place, "right") - 1]


def _pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One key for each pair of neighbours, words or phrases that overlap."""
    mixed = (left ^ (left >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + right
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _places(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of each key in a set of 2^``bits``."""
    other = keys * np.uint64(0xC2B2AE3D27D4EB4F)
    return keys >> np.uint64(64 - bits), (other ^ (other >> np.uint64(29))) >> np.uint64(64 - bits)


def _among(keys: np.ndarray, bit_set: np.ndarray) -> np.ndarray:
    """Which keys are probably in the set; all that are in it are found."""
    bits = (len(bit_set) * 64).bit_length() - 1
    found = np.ones(len(keys), bool)
    for place in _places(keys, bits):
        found &= (bit_set[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
    return found


def _candidates(keys: np.ndarray, frequent: list[np.ndarray]) -> list[np.ndarray]:
    """For phrases of one word, two words and so on, a key at each place where one begins that may be frequent, else 0.

    ``frequent`` has a bit set for each size but the last. A phrase may be
    frequent if the two in it that are one word shorter are.
    """
    found = [keys]
    for members in frequent:
        found[-1] = np.where(_among(found[-1], members), found[-1], 0)
        left, right = found[-1][:-1], found[-1][1:]
        found.append(np.where((left > 0) & (right > 0), _pairs(left, right), 0))
    return found


def bit_set(keys: DataFrame) -> np.ndarray:
    """A bit set of the only column's 64-bit keys; its size follows their number up to a fixed bound."""
    bits = min(max((keys.count() * BITS_PER_KEY).bit_length(), 10), MOST_BITS)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(1 << (bits - 6), np.uint64)
        for batch in batches:
            for place in _places(batch.column(0).to_numpy().view(np.uint64), bits):
                np.bitwise_or.at(own, place >> np.uint64(6), np.uint64(1) << (place & np.uint64(63)))
        slots = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(own[slots].view(np.int64))], names=["slot", "bits"])

    filled = keys.mapInArrow(fill, "slot long, bits long").groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    every = np.zeros(1 << (bits - 6), np.int64)
    every[filled["slot"].to_numpy()] = filled["bits"].to_numpy()
    return every.view(np.uint64)


def _counted(docs: DataFrame, count: Callable[[Words], dict], schema: str) -> DataFrame:
    """What ``count`` returns for the words of all documents, a few megabytes of text at a time."""

    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in stream:
            for lang, text in zip(batch.column(0), batch.column(1)):
                rows.append((lang.as_py(), text.as_py()))
                size += len(rows[-1][1])
                if size >= AT_ONCE:
                    yield pa.RecordBatch.from_pydict(count(Words(rows)))
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pydict(count(Words(rows)))

    return docs.mapInArrow(batches, schema)


def frequent_words(docs: DataFrame, least: int) -> DataFrame:
    """``lang, word, key, n`` of words seen ``least`` times or more; a NULL word has the language's total."""

    def count(found: Words) -> dict:
        keys, first, times = np.unique(found.keys, return_index=True, return_counts=True)
        keys, first, times = keys[keys > 0], first[keys > 0], times[keys > 0]
        langs = found.lang_at(first)
        totals: dict[str, int] = {}
        for lang, n in zip(langs, times.tolist()):
            totals[lang] = totals.get(lang, 0) + n
        return {
            "lang": pa.array([*langs, *totals], pa.string()),
            "word": pa.array([*(found.words[i] for i in first.tolist()), *[None] * len(totals)], pa.binary()),
            "key": pa.array(np.append(keys.view(np.int64), np.zeros(len(totals), np.int64))),
            "n": pa.array(np.append(times, np.array([*totals.values()], np.int64)), pa.int64()),
        }

    words = _counted(docs, count, "lang string, word binary, key long, n long")
    return words.groupBy("lang", "word", "key").agg(F.sum("n").alias("n")).where(F.col("word").isNull() | (F.col("n") >= least))


def phrase_counts(docs: DataFrame, words: DataFrame, longest: int, least: int) -> DataFrame:
    """``phrase`` (the keys of one to ``longest`` words) and ``n`` of all that occur ``least`` times or more."""
    frequent = [bit_set(words.select("key"))]
    columns = [f"w{k}" for k in range(longest)]

    def candidates(found: Words) -> dict:
        keys, times = np.unique(_candidates(found.keys, frequent)[-1], return_counts=True)
        return {"key": pa.array(keys[keys > 0].view(np.int64)), "n": pa.array(times[keys > 0], pa.int64())}

    for _ in range(2, longest):
        counts = _counted(docs, candidates, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
        frequent.append(bit_set(stored(counts.where(F.col("n") >= least).select("key"))))

    def windows(found: Words) -> dict:
        rows = np.zeros((longest, len(found.keys)), np.uint64)
        for k, begins in enumerate(_candidates(found.keys, frequent)[:longest]):  # the word k places on, if the window reaches it
            rows[k, : len(begins)] = np.where(begins > 0, found.keys[k:], 0)
        rows = rows[:, rows[0] > 0]
        rows = rows[:, np.lexsort(rows[::-1])]
        new = np.append(True, (rows[:, 1:] != rows[:, :-1]).any(0))[: rows.shape[1]]
        times = np.diff(np.append(np.flatnonzero(new), rows.shape[1]))
        return {**{c: pa.array(row[new].view(np.int64)) for c, row in zip(columns, rows)}, "n": pa.array(times, pa.int64())}

    # Equal windows are added up before the ROLLUP makes a row of each for every shorter phrase.
    longest_windows = _counted(docs, windows, ", ".join(f"{c} long" for c in columns) + ", n long").groupBy(*columns).agg(F.sum("n").alias("n"))
    phrase = F.array_compact(F.array(*columns))  # columns that are rolled up are NULL, padding is 0
    return (
        longest_windows.rollup(*columns)
        .agg(F.sum("n").alias("n"))
        .where((F.col("n") >= least) & (F.size(phrase) > 0))
        .select(phrase.alias("phrase"), "n")
        .where(F.element_at("phrase", -1) != 0)
    )


def _size() -> Column:
    return F.size("phrase")


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, covering: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much oftener their parts occur together than apart.

    Reads ``text`` and ``lang``. A phrase has two to ``longest`` words of one
    piece of text and occurs ``a`` times, at least ``least``. Its score is
    ``2000000 a / (l + r)``, rounded down, for the cut into two parts (``l``
    and ``r`` times) that scores lowest. A phrase is left out if a longer one
    around it occurs at least ``covering`` in 100 times as often. Returns
    ``lang, rank, phrase, a, l, r, n, score``; ``n`` is the language's number
    of words.

    A-Z is lower-cased. A NULL language is ``und``; NULL and empty texts have
    no words. Repeated rows count each time; ties go to the phrase first in
    byte order. An empty table gives an empty result; other columns are not read.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    words = stored(frequent_words(docs, least))
    named = words.where(F.col("word").isNotNull())
    phrases = stored(phrase_counts(docs, named, longest, least))
    candidates = phrases.where(_size() > 1)

    part = phrases.select(F.col("phrase").alias("part"), F.col("n").alias("times"))
    cuts = candidates.select("phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), _size() - 1)).alias("cut"))
    cuts = (
        cuts.withColumn("part", F.slice("phrase", F.lit(1), F.col("cut"))).join(part, "part").withColumnRenamed("times", "l")
        .withColumn("part", F.slice("phrase", F.col("cut") + 1, _size() - F.col("cut"))).join(part, "part").withColumnRenamed("times", "r")
    )
    score = F.expr("(2000000 * CAST(a AS DECIMAL(20, 0))) DIV (CAST(l AS DECIMAL(20, 0)) + r)").alias("score")
    scored = cuts.groupBy("phrase", "a").agg(F.min(F.struct(score, "cut", "l", "r")).alias("best")).select("phrase", "a", "best.*")

    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), _size() - 1),
            lambda n: F.transform(F.sequence(F.lit(1), _size() - n + 1), lambda at: F.slice("phrase", at, n)),
        )
    )
    around = candidates.where(_size() > 2).select(F.explode(inner).alias("phrase"), "n").groupBy("phrase").agg(F.max("n").alias("around"))
    covered = F.coalesce(F.col("around").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * covering, F.lit(False))
    kept = scored.join(around, "phrase", "left").where(~covered)

    spelt = (
        kept.select("phrase", F.posexplode("phrase").alias("at", "key"))
        .join(named.select("lang", "word", "key"), "key")
        .groupBy("lang", "phrase")
        .agg(F.array_sort(F.collect_list(F.struct("at", F.col("word").cast("string").alias("word")))).alias("words"))
        .select("lang", "phrase", F.array_join("words.word", " ").alias("text"))
    )
    order = [F.desc("score"), F.desc("a"), F.asc("text")]
    part_of_language = Window.partitionBy("lang", F.pmod(F.xxhash64("text"), F.lit(PARTS))).orderBy(*order)
    best = kept.join(spelt, "phrase").withColumn("place", F.row_number().over(part_of_language)).where(F.col("place") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    totals = words.where(F.col("word").isNull()).select("lang", F.col("n").alias("total"))
    return ranked.join(totals, "lang").select(
        "lang", "rank", F.col("text").alias("phrase"), "a", "l", "r", F.col("total").alias("n"), "score"
    )
