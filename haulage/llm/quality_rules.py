"""Quality rules learned from labelled documents, as an ordered list of Spark conditions.

Sequential covering: a rule is a conjunction of thresholds on text
statistics, grown on one part of the labelled documents and pruned on the
other; what it covers is set aside and the next rule is learned. The result
is a readable list that runs as one CASE expression over the whole corpus.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulage.llm.words import per_document

SYMBOLS = b"#*$%&|<>"
STATISTICS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_upper long, n_digits long, n_punctuation long, n_distinct_words long, n_short_lines long"
)
#: Shares that rules may test, each with the statistic it divides by.
SHARES = {
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "short_line_share": ("n_short_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}
FEATURES = ("n_words", *SHARES)
UPPER, DIGITS, PUNCTUATION = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:!?"


def text_statistics(text: bytes) -> tuple:
    """The numbers named in ``STATISTICS`` for one whole text.

    Words are runs of anything but ASCII white space. ``n_repeat_words``
    counts the words that lie in a window of three words found more than
    once; ``n_dup_lines`` the lines with a word that equal an earlier line.
    """
    words = text.split()
    packed = b"".join(words)

    def among(characters: bytes) -> int:
        return len(packed) - len(packed.translate(None, characters))

    windows = list(zip(words, words[1:], words[2:]))
    found = Counter(windows)
    repeated = 0
    if len(found) < len(windows):
        end = 0  # of the words counted so far
        for at, window in enumerate(windows):
            if found[window] > 1:
                repeated += at + 3 - max(at, end)
                end = at + 3
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(packed.decode("utf-8", "surrogatepass")),
        among(SYMBOLS),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        among(UPPER),
        among(DIGITS),
        among(PUNCTUATION),
        len(set(words)),
        sum(len(line) < 30 for line in lines),
    )


@dataclass(frozen=True)
class Condition:
    """One threshold: ``feature >= value`` or, if not ``above``, ``feature < value``."""

    feature: str
    above: bool
    value: float

    def column(self) -> Column:
        value = F.lit(self.value)
        return F.col(self.feature) >= value if self.above else F.col(self.feature) < value

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return table[self.feature] >= self.value if self.above else table[self.feature] < self.value


Rule = tuple[Condition, ...]


def _covers(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    return reduce(np.logical_and, (c.holds(table) for c in rule), np.ones(len(table["n_words"]), bool))


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, most: int) -> Rule:
    """Add the threshold of the greatest information gain until only ``bad`` rows are covered."""
    rule: Rule = ()
    inside = np.ones(len(bad), bool)
    while len(rule) < most and bad[inside].any() and not bad[inside].all():
        base = math.log2(bad[inside].mean())
        best = (1e-9, None)
        for feature in FEATURES:
            order = np.argsort(table[feature][inside], kind="stable")
            values, hits = table[feature][inside][order], np.cumsum(bad[inside][order])
            cuts = np.flatnonzero(values[1:] > values[:-1]) + 1
            if not len(cuts):
                continue
            below = hits[cuts - 1]
            for above, p, n in ((False, below, cuts), (True, hits[-1] - below, len(values) - cuts)):
                gain = np.where(p > 0, p * (np.log2(np.maximum(p, 1) / n) - base), 0)
                at = int(np.argmax(gain))
                if gain[at] > best[0]:
                    middle = float((values[cuts[at] - 1] + values[cuts[at]]) / 2)
                    best = (gain[at], Condition(feature, above, middle))
        if best[1] is None:
            break
        rule += (best[1],)
        inside &= best[1].holds(table)
    return rule


def _worth(rule: Rule, table: dict[str, np.ndarray], bad: np.ndarray) -> float:
    covered = bad[_covers(rule, table)]
    return (2 * covered.sum() - len(covered)) / max(1, len(covered))


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, most_conditions: int = 4) -> list[Rule]:
    """An ordered list of rules that cover ``bad`` rows with at least ``precision`` on rows held back.

    Every third row is held back for pruning: the last conditions of a new
    rule go while that makes it no worse there.
    """
    rules: list[Rule] = []
    held = np.arange(len(bad)) % 3 == 2
    while True:
        parts = [({k: v[x] for k, v in table.items()}, bad[x]) for x in (~held, held)]
        (grow, grow_bad), (prune, prune_bad) = parts
        rule = _grow(grow, grow_bad, most_conditions)
        choices = [rule[:k] for k in range(1, len(rule) + 1)]
        if not choices:
            return rules
        rule = max(choices, key=lambda r: _worth(r, prune, prune_bad))
        caught = prune_bad[_covers(rule, prune)]
        if len(caught) < 3 or caught.mean() < precision:
            return rules
        rules.append(rule)
        left = ~_covers(rule, table)
        table, bad, held = {k: v[left] for k, v in table.items()}, bad[left], held[left]


def verdict(rules: list[Rule]) -> Column:
    """False for rows that a rule covers, else true: one CASE expression in the order of the rules."""
    column = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        column = column.when(reduce(Column.__and__, (c.column() for c in rule)), F.lit(False))
    return column.otherwise(F.lit(True))


def base_failed() -> Column:
    """Too short, or more than half of its words lie in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _measured(docs: DataFrame, *keep: str) -> DataFrame:
    measured = per_document(docs, STATISTICS, text_statistics, *keep)
    return measured.withColumns(
        {name: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0)) for name, (a, b) in SHARES.items()}
    )


def fit_rules(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000) -> list[Rule]:
    """Learn rules for documents labelled ``quality`` 0 from at most ``most_labelled`` labelled documents.

    The sample is the labelled ids with the smallest hashes; without labels
    of both kinds there are no rules.
    """
    sample = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most_labelled)
    )
    rows = _measured(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "doc_id", "quality")
    known = rows.select("doc_id", "quality", *FEATURES).toPandas().sort_values("doc_id", ignore_index=True)
    if known["quality"].nunique() < 2:
        return []
    return learn_rules({f: known[f].to_numpy(float) for f in FEATURES}, known["quality"].to_numpy() == 0)


def judge_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Text statistics and verdict of every document, one row per input row.

    ``doc_id``, the columns of ``STATISTICS``, ``base_failed`` and ``kept``.
    A NULL text has no words and fails; an empty table gives an empty result.
    """
    names = [field.split()[0] for field in STATISTICS.split(", ")]
    return _measured(docs, "doc_id").select(
        "doc_id", *names, base_failed().alias("base_failed"), (~base_failed() & verdict(rules)).alias("kept")
    )


def keep_good(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The documents that pass, with all their columns, in one pass over ``docs``."""
    whole = docs.select(F.struct(*docs.columns).alias("document"))
    return _measured(whole, "document").where(~base_failed() & verdict(rules)).select("document.*")
