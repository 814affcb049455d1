"""Near duplicates by SimHash: a distributed self-join of the binary trie of fingerprints.

Fingerprints within a few bits of each other are found by walking the trie of
all fingerprints against itself: a pair of nodes carries the bits by which
their prefixes differ and is dropped as soon as that exceeds the budget. The
top levels are walked in the query plan (each prefix meets only the prefixes
within the budget), the rest in one task per pair of prefixes.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.functions.joins import join_crowded
from haulage.llm.scratch import ROW, numbered, one_of_each, stored
from haulage.llm.words import per_document
from haulage.operators.graphs import component_labels

SEED = 42
#: Trie levels walked in the plan at least; more only when a prefix would hold over BLOCK fingerprints on average.
TOP_BITS = 8
BLOCK = 1 << 17
#: Node pairs with at most this many leaf pairs are compared leaf by leaf.
LEAVES = 1024
#: Leaf pairs compared at once.
AT_ONCE = 1 << 21


def fingerprint(text: bytes, width: int = 3) -> int:
    """The 64-bit SimHash of the text's word shingles, A-Z lower-cased, as a signed integer.

    Shingles count as often as they occur. A text with fewer words than
    ``width`` is one shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(width, len(words)) - 1 :].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(first, last)), "<u8", len(last))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        part = hashes[at : at + (1 << 15)].view(np.uint8)
        ones += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the least node it is linked with, over any number of links ``a``-``b``."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, before[a], low)
        np.minimum.at(label, before[b], low)
        while not np.array_equal(label, label[label]):
            label = label[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    return label


def _split(keys, low, high, prefix, bit):
    """Where the keys with ``bit`` set start in the sorted slices ``low:high`` below ``prefix``."""
    return np.clip(np.searchsorted(keys, prefix | bit), low, high)


def trie_links(left: np.ndarray, right: np.ndarray, top: int, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """A forest over the links between sorted distinct fingerprints that differ in at most ``budget`` bits.

    All of ``left`` share their first ``top`` bits, and so do all of
    ``right``. Returns pairs of fingerprints that connect exactly what the
    links connect, at most one per fingerprint.
    """
    every = np.union1d(left, right)
    spot = [np.searchsorted(every, x) for x in (left, right)]
    if not len(left) or not len(right):
        return every[:0], every[:0]
    root = np.uint64(0) if not top else np.uint64(((1 << top) - 1) << (64 - top))
    def one(x, kind=np.int64):
        return np.array([x], kind)

    head = int(np.bitwise_count((left[0] ^ right[0]) & root))
    pairs = [one(0), one(len(left)), one(0), one(len(right)), one(left[0] & root, np.uint64), one(right[0] & root, np.uint64), one(head)]
    label = np.arange(len(every))

    def compare(nodes):
        nonlocal label
        a0, a1, b0, b1 = nodes[:4]
        sizes = (a1 - a0) * (b1 - b0)
        cuts = np.searchsorted(np.cumsum(sizes), np.arange(AT_ONCE, sizes.sum() + AT_ONCE, AT_ONCE)) + 1
        start = 0
        for cut in [*np.unique(np.minimum(cuts, len(sizes))).tolist()]:
            part = slice(start, cut)
            start, size = cut, sizes[part]
            if not size.sum():
                continue
            place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            wide = np.repeat((b1 - b0)[part], size)
            i = np.repeat(a0[part], size) + place // wide
            j = np.repeat(b0[part], size) + place % wide
            near = np.bitwise_count(left[i] ^ right[j]) <= budget
            u, v = label[spot[0][i[near]]], label[spot[1][j[near]]]
            label = _forest(u, v, len(every))[label]

    for depth in range(top, 65):
        a0, a1, b0, b1, pa_, pb, apart = pairs
        small = ((a1 - a0) * (b1 - b0) <= LEAVES) | (depth == 64)
        compare([x[small] for x in pairs])
        a0, a1, b0, b1, pa_, pb, apart = (x[~small] for x in pairs)
        if not len(a0):
            break
        bit = np.uint64(1 << (63 - depth))
        am, bm = _split(left, a0, a1, pa_, bit), _split(right, b0, b1, pb, bit)
        children = [
            (a0, am, b0, bm, pa_, pb, apart),
            (am, a1, bm, b1, pa_ | bit, pb | bit, apart),
            (a0, am, bm, b1, pa_, pb | bit, apart + 1),
            (am, a1, b0, bm, pa_ | bit, pb, apart + 1),
        ]
        pairs = [np.concatenate(x) for x in zip(*children)]
        alive = (pairs[1] > pairs[0]) & (pairs[3] > pairs[2]) & (pairs[6] <= budget)
        pairs = [x[alive] for x in pairs]
    moved = label != np.arange(len(every))
    return every[moved], every[label[moved]]


def fingerprint_links(prints: DataFrame, budget: int) -> DataFrame:
    """Pairs ``a, b`` that connect all distinct fingerprints within ``budget`` bits, directly or by chains.

    ``prints`` has one column ``fp`` of distinct fingerprints. A prefix that
    many fingerprints share is dealt out in slices, each of which meets the
    whole of the other side.
    """
    total = prints.count()
    top = min(24, max(TOP_BITS, (total // BLOCK).bit_length()))
    masks = [sum(1 << i for i in c) for k in range(min(budget, top) + 1) for c in combinations(range(top), k)]
    own = F.shiftrightunsigned("fp", 64 - top)
    crowded = prints.groupBy(own.alias("prefix")).count().where(F.col("count") > BLOCK)
    slices = crowded.select(F.col("prefix").alias("low"), F.ceil(F.col("count") / BLOCK).cast("int").alias("slices"))
    met = prints.select("fp", own.alias("own"), F.explode(F.lit(masks).cast("array<bigint>")).alias("mask")).select(
        "fp", "own", F.col("own").bitwiseXOR(F.col("mask")).alias("other")
    )
    met = met.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    met = met.join(slices, "low", "left").fillna(1, "slices")  # a few rows: prefixes with over BLOCK fingerprints
    dealt = met.where(F.col("own") == F.col("low")).withColumn("slice", F.pmod(F.xxhash64("fp"), "slices").cast("int"))
    whole = met.where(F.col("own") == F.col("high")).withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    units = dealt.select("low", "high", "slice", "fp", F.lit(True).alias("dealt")).unionByName(
        whole.select("low", "high", "slice", "fp", F.lit(False).alias("dealt"))
    )

    def links(unit: pa.Table) -> pa.Table:
        keys = unit["fp"].to_numpy().view(np.uint64)
        first = unit["dealt"].to_numpy()
        a, b = trie_links(np.sort(keys[first]), np.sort(keys[~first]), top, budget)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return units.groupBy("low", "high", "slice").applyInArrow(links, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 3, budget: int = 2) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of at most ``budget`` bits.

    Reads ``doc_id`` and the whole ``text``; returns one row per input row:
    ``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the
    smallest ``doc_id`` of the group. A NULL text counts as empty; texts
    without words share fingerprint zero and are linked like any others. An
    empty table gives an empty result.
    """
    marks = stored(per_document(docs, "fp long", lambda text: (fingerprint(text, width),), "doc_id"))
    prints = marks.groupBy("fp").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    edges = stored(fingerprint_links(prints.select("fp"), budget))
    ends = edges.select(F.explode(F.array("a", "b")).alias("node"))
    linked = component_labels(ends, edges).select(F.col("node").alias("fp"), "label")
    members = stored(prints.drop("copies").join(linked, "fp"))
    least = members.groupBy("label").agg(F.min("first").alias("least"), F.count(F.lit(1)).alias("size"))
    named = join_crowded(members, least, "label", "size", edges.count()).select("fp", "least")
    groups = stored(prints.join(named, "fp", "left").select("fp", "copies", F.coalesce("least", "first").alias("component_id")))
    return join_crowded(marks, groups, "fp", "copies", marks.count()).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, width: int = 3, budget: int = 2) -> DataFrame:
    """``docs`` with one row of each group, that of the smallest id; all columns kept."""
    rows = numbered(docs)
    found = near_duplicates(rows.select(F.col(ROW).alias("doc_id"), "text"), width, budget)
    found = found.where(F.col("doc_id") != F.col("component_id"))
    return one_of_each(rows, found.select(F.col("doc_id").alias(ROW), F.col("component_id").alias("label")), largest=False)
