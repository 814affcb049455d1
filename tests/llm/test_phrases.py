import random
import re
from collections import Counter, defaultdict

from corpus import documents, odd_tables, texts
from pyspark.sql import functions as F

from haulage.llm import phrases


def plain(rows, longest, least, covering, top):
    """The same phrases by counting every run of words."""
    times, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            times[lang].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = []
    for lang, f in times.items():
        some = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in some.items():
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            inside = any(
                len(q) > len(p) and 100 * b >= covering * a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
                for q, b in some.items()
            )
            if not inside:
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        found += [
            (lang, rank, p.decode(), -a, left, right, total[lang], -score)
            for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)
        ]
    return sorted(found)


def corpus():
    rng = random.Random(11)
    words = "red Green blue the the of grey été ß".split()
    marks = [" "] * 12 + [", ", ".", "\n", "\t", "\r\n", "  ", " ", "\x1c"]
    rows = []
    for _ in range(300):
        text = "".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randrange(40)))
        rows.append((rng.choice(["en", "de", None, ""]), text + rng.choice(["", " New York City hall", " the the the the the"])))
    return rows + [("en", None), (None, ""), ("en", "one phrase of its own " * 3_000)]


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "AT_ONCE", 2_000)
    rows = corpus()
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    for longest, least, covering, top in ((4, 5, 80, 2000), (3, 12, 50, 7)):
        found = phrases.collocations(docs, longest, least, covering, top).collect()
        assert sorted(map(tuple, found)) == plain(rows, longest, least, covering, top)


def test_rare_words_have_no_influence_on_a_full_bit_set(spark, monkeypatch):
    monkeypatch.setattr(phrases, "MOST_BITS", 10)
    monkeypatch.setattr(phrases, "BITS_PER_KEY", 1)
    docs = documents(spark, [f"{t} new york {t}" for t in texts()[:40]])
    rows = [(r.lang, r.text) for r in docs.collect()]
    found = phrases.collocations(docs, least=20).collect()
    assert sorted(map(tuple, found)) == plain(rows, 4, 20, 80, 2000) and any(r.phrase == "new york" for r in found)


def test_windows_end_where_no_phrase_is_frequent(spark, monkeypatch):
    """Pairs of these words are frequent and no run of three is: no window has three words."""
    counted, frames = phrases._counted, []
    monkeypatch.setattr(phrases, "_counted", lambda *rest: frames.append(counted(*rest)) or frames[-1])
    rng = random.Random(5)
    rows = [("en", " ".join(rng.choices("red green blue the of grey new york city hall".split(), k=200))) for _ in range(20)]
    found = phrases.collocations(spark.createDataFrame(rows, "lang string, text string"), least=20).collect()
    assert sorted(map(tuple, found)) == plain(rows, 4, 20, 80, 2000) and found
    assert frames[-1].where("w1 != 0").count() > 0
    assert frames[-1].where("w2 != 0").count() == 0


def test_odd_tables(spark):
    for docs in odd_tables(spark).values():
        rows = [(r.lang, r.text) for r in docs.select("lang", "text").collect()]
        assert sorted(map(tuple, phrases.collocations(docs, least=2).collect())) == plain(rows, 4, 2, 80, 2000)
    clashing = documents(spark, ["new york " * 9]).withColumns({c: F.lit("x") for c in ("word", "key", "n", "phrase", "w0", "rank")})
    assert phrases.collocations(clashing, least=2).count() > 0
