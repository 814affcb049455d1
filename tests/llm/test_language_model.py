import math
from collections import Counter

import numpy as np
from corpus import documents, odd_tables, texts
from pyspark.sql import functions as F

from haulage.llm import language_model as lm


def scored(docs):
    return lm.score_texts(docs, F.coalesce(F.col("doc_id") % 5, F.lit(0)) == 1, F.col("doc_id") % 7 == 0)


def test_counts_and_base_match_a_plain_model(spark):
    found = {r.doc_id: r for r in scored(documents(spark)).collect()}
    tokens = [[*(t or "").encode().lower().split(), b"\n"] for t in texts()]
    counts = Counter(w for i, words in enumerate(tokens) if i % 5 != 1 for w in words)
    total, distinct = sum(counts.values()), len(counts)
    for i, words in enumerate(tokens):
        row = found[i]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert (row.held_out, row.n_tokens, row.train_tokens) == (i % 5 == 1, len(words), total)
        assert row.n_known == sum(w in counts for w in words)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert -math.inf < row.score < 0


def test_scores_match_a_plain_model(spark):
    """The same model from dictionaries, with mixture weights learned token by token."""
    tokens = [["^", *(t or "").encode().lower().split(), b"\n"] for t in texts()]

    def counted(ids):
        words = Counter(w for i in ids for w in tokens[i][1:])
        pairs = Counter(p for i in ids for p in zip(tokens[i], tokens[i][1:]))
        return {**words, "^": len(ids)}, pairs, sum(words.values()), len(words)

    def shares(i, words, pairs, total, distinct):
        for a, b in zip(tokens[i], tokens[i][1:]):
            before = words.get(a, 0)
            yield before.bit_length(), (pairs.get((a, b), 0) / max(before, 1), words.get(b, 0) / total, 1 / (distinct + 1))

    training = [i for i in range(len(tokens)) if i % 5 != 1]
    model = counted([i for i in training if i % 7])
    seen = {}
    for i in training:
        if i % 7 == 0:
            for bucket, share in shares(i, *model):
                seen.setdefault(bucket, []).append(share)

    def likeliest(events):
        weights = [1 / 3] * 3
        for _ in range(200):
            parts = [[w * p for w, p in zip(weights, event)] for event in events]
            weights = [sum(part[k] / sum(part) for part in parts) / len(parts) for k in range(3)]
        return weights

    general = likeliest([event for events in seen.values() for event in events])
    weights = {bucket: likeliest(events) for bucket, events in seen.items()}
    model = counted(training)
    found = {r.doc_id: r.score for r in scored(documents(spark)).collect()}
    for i in range(len(tokens)):
        mixed = [sum(w * p for w, p in zip(weights.get(b, general), share)) for b, share in shares(i, *model)]
        assert math.isclose(found[i], sum(map(math.log10, mixed)), rel_tol=0.02), i


def test_word_order_is_learned(spark):
    rng = np.random.default_rng(4)
    some = []
    for _ in range(400):  # each word settles the next but for one time in ten
        words = [0]
        for _ in range(60):
            words.append((words[-1] * 7 + 3) % 50 if rng.random() < 0.9 else int(rng.integers(50)))
        some.append(" ".join(f"w{w}" for w in words))
    held = scored(documents(spark, some)).where("held_out").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    ideal = 0.9 * math.log10(0.902) + 0.1 * math.log10(0.002)
    assert held[0] / held[2] > ideal - 0.05 and held[0] > 0.5 * held[1]


def test_weights_are_the_likeliest():
    shares = np.array([[0.9, 0.1], [0.0, 0.4], [0.2, 0.3]])
    times = np.array([50.0, 20.0, 30.0])
    weight = lm.learn_weights(np.zeros(3, int), shares, times)[0][0]
    grid = np.linspace(0.001, 0.999, 999)
    likely = (times * np.log(np.outer(grid, shares[:, 0]) + np.outer(1 - grid, shares[:, 1]))).sum(1)
    assert abs(weight - grid[np.argmax(likely)]) < 2e-3


def test_odd_tables(spark):
    assert {k: scored(t).count() for k, t in odd_tables(spark).items()} == {"empty": 0, "repeated": 6, "clashing": 3}
