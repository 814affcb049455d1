import re

import numpy as np
from corpus import documents, odd_tables, sentence, texts

from haulage.llm import quality_rules as rules


def slow_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = {w for w in set(windows) if windows.count(w) > 1} if len(words) < 2_000 else None
    inside = {i + k for i, w in enumerate(windows) if w in seen for k in range(3)} if seen is not None else None
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), inside and len(inside) or 0


def test_statistics_match_their_definitions(spark):
    some = [*texts()[:50], "a b c a b c d", "a a a a", "x # |y| <b>\nline\nline\n\n \nline", "one two one two one", "ä b c"]
    found = rules.judge_quality(documents(spark, some), []).orderBy("doc_id").collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for row, text in zip(found, some, strict=True):
        expected = slow_statistics(text)
        assert tuple(row[n] for n in names) == expected
        assert row.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert row.kept != row.base_failed


def test_learned_rules_hold_on_other_documents(spark):
    rng = np.random.default_rng(1)
    import random

    draw = random.Random(2)
    bad = rng.random(900) < 0.3
    some = [sentence(draw, 80).replace(" ", " ## " if b else " ") for b in bad]
    docs = documents(spark, some)
    labels = spark.createDataFrame([(i, int(not b)) for i, b in enumerate(bad.tolist()) if i < 600], "doc_id long, quality int")
    learned = rules.fit_rules(docs, labels)
    assert learned
    kept = {r.doc_id: r.kept for r in rules.judge_quality(docs, learned).collect()}
    assert all(kept[i] != bad[i] for i in range(600, 900))


def test_without_two_kinds_of_labels_there_are_no_rules(spark):
    labels = spark.createDataFrame([(1, 1), (None, 0), (2, None)], "doc_id long, quality int")
    assert rules.fit_rules(documents(spark), labels) == []


def test_odd_tables(spark):
    for name, docs in odd_tables(spark).items():
        assert rules.judge_quality(docs, []).count() == docs.count()
        kept = rules.keep_good(docs, [])
        assert kept.columns == docs.columns and kept.count() == 0, name
    docs = documents(spark)
    good = rules.judge_quality(docs, []).where("kept").count()
    assert 0 < rules.keep_good(docs, []).count() == good
