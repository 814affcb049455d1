"""Corpus-scored texts: a word-pair model smoothed by deleted interpolation.

The probability of a word mixes its share after the word before, its share
of all words and a uniform share. The mixture weights depend on how often
the word before was seen; they are learned by expectation-maximisation on
documents whose counts were deleted from the model for that purpose. Counts
cover the whole corpus and stay with their owners (see ``exchange``).
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulage.llm.exchange import ask_owners, in_blocks, owner_parts, with_answers
from haulage.llm.scratch import stored

#: What a document is for: its counts make the model, or its counts weigh it, or it is only scored.
COUNTED, WEIGHING, SCORED = 0, 1, 2
END = b"\n"  # no word has white space
#: Keys of single words are even, those of word pairs and of the start of a text odd.
START = np.uint64(1)
#: Steps of a probability's binary logarithm that the weights are learned from, and the least probability told apart.
FINE, LEAST = 4, 2.0**-40
#: Frequencies of the word before, by their binary logarithm.
BUCKETS = 40
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _pack(values: np.ndarray) -> bytes:
    """The bytes of all values by significance: the leading ones are mostly zero and compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpack(packed: bytes, kind=np.int64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(kind).ravel()


class Grams:
    """The words and word pairs of some texts, by distinct key."""

    def __init__(self, texts: list[bytes]):
        digest = xxhash.xxh3_64_intdigest
        parts = []
        for text in texts:
            words = [*text.lower().split(), END]
            parts.append(np.fromiter(map(digest, words), np.uint64, len(words)))
        self.lengths = np.array([len(x) for x in parts], np.int64)
        self.firsts = np.cumsum(self.lengths) - self.lengths
        words = np.concatenate([*parts, np.empty(0, np.uint64)]) & ~np.uint64(1)
        before = np.append(START, words[:-1])[: len(words)]
        before[self.firsts] = START
        pairs = (before ^ (before >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + words
        pairs = (pairs ^ (pairs >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        every = np.concatenate([words, pairs | np.uint64(1), np.full(len(texts), START)])
        order = np.argsort(every)
        ranked = every[order]
        new = np.append(True, ranked[1:] != ranked[:-1])[: len(ranked)]
        place = np.empty(len(every), np.int64)
        place[order] = np.cumsum(new) - 1
        self.keys = ranked[new]
        self.word, self.pair, self.start = np.split(place, [len(words), 2 * len(words)])

    def counts(self, counted: np.ndarray) -> np.ndarray:
        """How often each key occurs in the texts that are ``counted``."""
        tokens = np.repeat(counted, self.lengths)
        places = np.concatenate([self.word[tokens], self.pair[tokens], self.start[counted]])
        return np.bincount(places, minlength=len(self.keys)).astype(np.int64)

    def totals(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token the corpus counts of the word, of the word before and of both, from counts by key."""
        word = counts[self.word]
        before = np.append(0, word[:-1])[: len(word)]
        if len(self.start):
            before[self.firsts] = counts[self.start[0]]
        return word, before, counts[self.pair]


def _tables(rows: pa.Table) -> list[tuple[pa.Table, np.ndarray]]:
    """The weighing documents and the others, each with its parts."""
    part = rows["part"].to_numpy()
    return [(rows.filter(pa.array(x)), part[x]) for x in (part == WEIGHING, part != WEIGHING)]


def _count(messages: list[bytes]) -> list[bytes]:
    """Corpus totals for the keys of each message, without and with the weighing documents.

    Each answer starts with four numbers for ``_sizes``, which are the same for all.
    """
    letters = [[(np.cumsum(_unpack(k, np.uint64), dtype=np.uint64), _unpack(c)) for k, c in pickle.loads(m)] for m in messages]
    keys = np.concatenate([k for letter in letters for k, _ in letter])
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    new = np.append(True, ranked[1:] != ranked[:-1])[: len(ranked)]
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    totals = []
    for deleted in (True, False):
        counts = [np.zeros_like(c) if deleted and not k else c for letter in letters for k, (_, c) in enumerate(letter)]
        totals.append(np.bincount(place, np.concatenate(counts), int(new.sum())).astype(np.int64))
    single = (ranked[new] & np.uint64(1)) == 0
    sums = np.array([(t[single].sum(), (t[single] > 0).sum()) for t in totals], ">i8").tobytes()
    answers, at = [], 0
    for letter in letters:
        weighing, others = (place[a:b] for a, b in ((at, at + len(letter[0][0])), (at + len(letter[0][0]), at + sum(len(k) for k, _ in letter))))
        at += len(weighing) + len(others)
        answers.append(sums + pickle.dumps((_pack(totals[0][weighing]), _pack(totals[1][weighing]), _pack(totals[1][others]))))
    return answers


def _sizes(answers: DataFrame) -> list[int]:
    """Training tokens and distinct words, first without and then with the weighing documents."""
    numbers = [F.conv(F.hex(F.substring("answer", start, 8)), 16, 10).cast("long") for start in (1, 9, 17, 25)]
    by_owner = answers.select("owner", *(n.alias(f"n{i}") for i, n in enumerate(numbers))).distinct()
    return [n or 0 for n in by_owner.agg(*(F.sum(f"n{i}") for i in range(4))).first()]


def _shares(word, before, pair, tokens: int, distinct: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of the word before, and the three shares that are mixed."""
    bucket = np.minimum(np.frexp(before.astype(float))[1], BUCKETS - 1)
    return bucket, pair / np.maximum(before, 1), word / max(tokens, 1), np.full(len(word), 1 / (distinct + 1))


def learn_weights(bucket, shares: np.ndarray, times: np.ndarray, most_steps: int = 200) -> np.ndarray:
    """Mixture weights per bucket that make the events likeliest, by expectation-maximisation.

    ``shares`` has one row per kind of event and one column per component,
    ``times`` how often it happened. Buckets without events get the weights
    of all events together.
    """

    def fit(p, n):
        weights = np.full(p.shape[1], 1 / p.shape[1])
        for _ in range(most_steps):
            mixed = p * weights
            new = (n[:, None] * mixed / mixed.sum(1, keepdims=True)).sum(0) / n.sum()
            if np.abs(new - weights).max() < 1e-7:
                return new
            weights = new
        return weights

    if not len(times):
        return np.tile([0.5, 0.4, 0.1], (BUCKETS, 1))
    weights = np.tile(fit(shares, times), (BUCKETS, 1))
    for b in np.unique(bucket):
        weights[b] = fit(shares[bucket == b], times[bucket == b])
    return np.maximum(weights, 1e-6) / np.maximum(weights, 1e-6).sum(1, keepdims=True)


def score_texts(docs: DataFrame, held_out: Column, weighing: Column) -> DataFrame:
    """Log probabilities of whole texts by a model of the texts that are not ``held_out``.

    One row per input row: ``doc_id, held_out, n_tokens, n_known`` (tokens
    seen in training), ``train_tokens, base_score`` (by word frequency
    alone) and ``score``, both decimal logarithms. Training documents that
    are ``weighing`` learn the mixture weights; the final counts have all
    training documents. A-Z is lower-cased; a text is its words and an end
    token, so a NULL or empty text is the end token alone. An empty table
    gives an empty result.
    """
    part = F.when(held_out, SCORED).when(weighing, WEIGHING).otherwise(COUNTED)
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    blocks = in_blocks(docs.select("doc_id", text, part.alias("part")), bits=11)
    bits = (docs.count() // 4096).bit_length()

    def question(rows: pa.Table):
        grams = []
        for table, parts in _tables(rows):
            found = Grams(table["text"].to_pylist())
            grams.append((found.keys, found.counts(parts != SCORED), owner_parts(found.keys, bits)))
        for owner in sorted(set().union(*(slices for _, _, slices in grams))):
            own = [(k[s.get(owner, slice(0))], c[s.get(owner, slice(0))]) for k, c, s in grams]
            yield owner, pickle.dumps([(_pack(np.diff(k, prepend=np.uint64(0))), _pack(c)) for k, c in own])

    answers = stored(ask_owners(blocks, question, _count))
    *before_weighing, tokens, types = _sizes(answers)

    def gathered(replies: dict[int, bytes]):
        letters = [pickle.loads(replies[owner][32:]) for owner in sorted(replies)]
        return [np.concatenate([_unpack(x[k]) for x in letters]) for k in range(3)]

    def events(rows: pa.Table, replies: dict[int, bytes]) -> pa.Table:
        names = ("bucket", "pair", "word", "times")
        if not len(rows) or not replies:
            return pa.table({name: pa.array([], pa.int64()) for name in names})
        counts, _, _ = gathered(replies)
        bucket, *shares = _shares(*Grams(rows["text"].to_pylist()).totals(counts), *before_weighing)
        steps = [np.where(p > 0, np.rint(FINE * np.log2(np.maximum(p, LEAST))), -(2**15)).astype(np.int64) for p in shares[:2]]
        cells, times = np.unique(np.stack([bucket.astype(np.int64), *steps]), axis=1, return_counts=True)
        return pa.table(dict(zip(names, [*cells, times])))

    happened = (
        with_answers(blocks.where(F.col("part") == WEIGHING), answers, events, "bucket long, pair long, word long, times long")
        .groupBy("bucket", "pair", "word")
        .agg(F.sum("times").alias("times"))
        .toPandas()  # at most 40 buckets x 162 x 162 steps, whatever the corpus
        .sort_values(["bucket", "pair", "word"])
    )
    shares = [np.where(happened[x] > -(2**15), 2.0 ** (happened[x] / FINE), 0) for x in ("pair", "word")]
    uniform = np.full(len(happened), 1 / (before_weighing[1] + 1))
    weights = learn_weights(happened["bucket"].to_numpy(), np.stack([*shares, uniform], 1), happened["times"].to_numpy(float))

    def score(rows: pa.Table, replies: dict[int, bytes]) -> pa.Table:
        _, weighed, others = gathered(replies)
        found = []
        for (table, parts), counts in zip(_tables(rows), (weighed, others)):
            if not len(table):
                continue
            grams = Grams(table["text"].to_pylist())
            word, before, pair = grams.totals(counts)
            bucket, *shares = _shares(word, before, pair, tokens, types)
            chance = np.einsum("ij,ij->j", weights[bucket].T, np.stack(shares))
            base = np.log10((word + 0.5) / (tokens + 0.5 * (types + 1)))
            sums = [np.add.reduceat(x, grams.firsts) for x in ((word > 0).astype(np.int64), base, np.log10(chance))]
            found.append(
                pa.table(
                    {
                        "doc_id": table["doc_id"],
                        "held_out": parts == SCORED,
                        "n_tokens": grams.lengths,
                        "n_known": sums[0],
                        "train_tokens": np.full(len(table), tokens),
                        "base_score": sums[1],
                        "score": sums[2],
                    }
                )
            )
        return pa.concat_tables(found)

    return with_answers(blocks, answers, score, SCORES)
