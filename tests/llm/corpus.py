"""Small made-up corpora for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns whose names the operators use themselves.
CLASHING = ("block", "fp", "part", "kept", "n_words", "row", "owner", "_text", "document", "shard")
WORDS = "stone river lamp quiet seven garden under paper window salt morning copper thread valley small bright".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def texts(seed: int = 7) -> list[str | None]:
    """Plain texts with copies in other case, near copies, NULL, empty, blank, wordless, very long and accented ones."""
    rng = random.Random(seed)
    plain = [sentence(rng, rng.randrange(60, 400)) for _ in range(40)]
    near = [f"{text} {sentence(rng, 1)}" for text in plain[:5]]
    odd = [None, None, "", "", " \t\n ", "word", "two words", "é　ß 𝄞 " * 70, "a" * 50_000, "line\n" * 9_000, sentence(rng, 20_000)]
    return [*plain, plain[0].upper(), plain[0], plain[3].title(), *near, *odd]


def documents(spark, some=None):
    found = texts() if some is None else some
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(found)], SCHEMA)


def odd_tables(spark):
    """Tables that must not break an operator: no rows, repeated rows and NULLs in every column, clashing names."""
    repeated = [(1, "same text here", "en", "s", 14)] * 3 + [(None, None, None, None, None)] * 2 + [(None, "same text here", None, None, None)]
    clashing = documents(spark, ["one text", "one text", None])
    for name in CLASHING:
        clashing = clashing.selectExpr("*", f"'x' AS `{name}`")
    return {
        "empty": spark.createDataFrame([], SCHEMA),
        "repeated": spark.createDataFrame(repeated, SCHEMA),
        "clashing": clashing,
    }
