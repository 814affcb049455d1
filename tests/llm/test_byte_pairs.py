import os
import random

import numpy as np
import pytest
import tiktoken
from corpus import documents, odd_tables, texts
from hypothesis import given, settings
from hypothesis import strategies as st

from haulage.llm import byte_pairs

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken") for name in ("byte_bpe_50k", "byte_bpe_multi_50k")]
WORDS = byte_pairs.vocabulary(PATHS[0])
ODD = "aaaaabcdefthe theing'reS'll 0123 \n\t\r\x1c\x85  é　ß𝄞!!--==__"


def library(path):
    words = byte_pairs.vocabulary(path)
    return tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=words.ranks, special_tokens={})


PLAIN = library(PATHS[0])


def ids(words, text):
    return np.frombuffer(words.encode(text), "<u4").tolist()


@pytest.mark.parametrize("path", PATHS)
def test_ids_are_the_librarys(path):
    words, plain, rng = byte_pairs.vocabulary(path), library(path), random.Random(5)
    some = [t for t in texts() if t] + ["".join(rng.choices(ODD, k=rng.randrange(300))) for _ in range(3_000)]
    some += [b.decode("utf-8", "ignore") + a.decode("utf-8", "ignore") for a, b in zip(words.ranks, rng.sample([*words.ranks], len(words.ranks)))]
    for text in some:
        assert ids(words, text) == plain.encode_ordinary(text)
        assert words.decode(words.encode(text)) == text.encode()


def test_characters_are_split_alike():
    for first in range(0, 0x3400, 64):
        text = "".join(f"a{chr(c)}a {chr(c)}1" for c in range(first, first + 64))
        assert ids(WORDS, text) == PLAIN.encode_ordinary(text)


@given(st.text(ODD, max_size=60), st.lists(st.tuples(st.floats(0, 1), st.integers(0, 9), st.text(ODD, max_size=9)), max_size=6))
@settings(max_examples=200, deadline=None)
def test_edits_and_appends_keep_ids_exact(text, edits):
    edited = byte_pairs.EditedText(WORDS, text)
    for where, length, new in edits:
        start = int(where * len(text))
        edited.replace(start, min(start + length, len(text)), new)
        text = text[:start] + new + text[start + length :]
        assert edited.text == text and edited.ids() == PLAIN.encode_ordinary(text)
    edited.append("'")
    edited.append("re")
    assert edited.ids() == PLAIN.encode_ordinary(text + "'re")


def test_an_edit_is_encoded_anew_only_near_it(monkeypatch):
    rng = random.Random(2)
    text = "".join(rng.choices("abcdefghij", k=20_000))
    edited = byte_pairs.EditedText(WORDS, text)
    steps = []
    real = byte_pairs.Vocabulary.beside
    monkeypatch.setattr(byte_pairs.Vocabulary, "beside", lambda *a: steps.append(1) or real(*a))
    edited.replace(10_000, 10_003, "the")
    edited.append("end")
    assert len(steps) < 2_000
    assert edited.ids() == PLAIN.encode_ordinary(text[:10_000] + "the" + text[10_003:] + "end")


def test_documents_and_odd_tables(spark):
    rows = byte_pairs.decode_documents(byte_pairs.encode_documents(documents(spark), PATHS[0]), PATHS[0]).collect()
    for row, text in zip(sorted(rows), texts()):
        assert np.frombuffer(row.ids, "<u4").tolist() == PLAIN.encode_ordinary(text or "") and row.decoded == (text or "").encode()
    counts = {k: byte_pairs.encode_documents(t, PATHS[0]).count() for k, t in odd_tables(spark).items()}
    assert counts == {"empty": 0, "repeated": 6, "clashing": 3}
