"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of some bytes has exactly one encoding, and so one last token.
A token is the last one of a prefix if it ends there and BPE keeps it beside
the last token of the shorter prefix before it. Those last tokens are all
that is stored: the ids follow by walking back from the end, more bytes can
be appended without looking at the earlier ones again, and after an edit the
table is computed anew only until it agrees with the old one.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import cache
from itertools import count

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

#: How the vocabularies split text before they merge bytes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Matches of the pattern whose ids a task remembers, and the longest of them in characters.
REMEMBERED, SHORT = 1 << 18, 48
#: No token's id.
NEVER = 1 << 62


class Vocabulary(dict):
    """The ranks of a byte-level BPE vocabulary; as a dictionary, the ids of each match as bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.matches = regex.compile(PATTERN).findall
        self._beside: dict[tuple[int, int], bool] = {}
        #: The tokens that stand at the left and at the right end of each token while it is merged together, the single byte first.
        self.edges: tuple[dict[int, list[int]], ...] = ({}, {})
        self.ends = ahocorasick.Automaton()
        for token in sorted(ranks, key=len):
            rank = ranks[token]
            if halves := self._halves(token):
                for edge, half in zip(self.edges, halves):
                    edge[rank] = [*edge[half], rank]
            elif len(token) == 1:
                self.edges[0][rank] = self.edges[1][rank] = [rank]
            else:
                continue  # merges never make this token: it only stands for a whole match
            self.ends.add_word(token.decode("latin-1"), (rank, len(token)))
        self.ends.make_automaton()

    def _halves(self, token: bytes) -> tuple[int, int] | None:
        """The two tokens that BPE merges last into this one; None for single bytes and for tokens it never makes."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            merges = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            at = merges.index(min(merges))
            if merges[at] == NEVER:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None

    def beside(self, left: int, right: int) -> bool:
        """True if BPE leaves these two tokens side by side.

        Both are merged together in the order of ranks. At each moment two
        tokens touch; if they would be merged before either of them grows on
        its own side, the pair does not last. Of equal ranks the left one merges first.
        """
        known = self._beside.get((left, right))
        if known is not None:
            return known
        if len(self._beside) > 8 * REMEMBERED:
            self._beside.clear()
        before, after = iter(self.edges[1][left]), iter(self.edges[0][right])
        a, b = next(before), next(after)
        next_a, next_b = next(before, NEVER), next(after, NEVER)
        while True:
            merged = self.ranks.get(self.token[a] + self.token[b], NEVER)
            lasts = merged >= next_a or merged > next_b
            if not lasts or next_a == next_b == NEVER:
                break
            if next_a <= next_b:
                a, next_a = next_a, next(before, NEVER)
            else:
                b, next_b = next_b, next(after, NEVER)
        self._beside[left, right] = lasts
        return lasts

    def last_tokens(self, data: bytes, known: list[int] | None = None, old: list[int] | None = None, same: int = 0) -> list[int]:
        """The last token of every prefix of ``data``; -1 for the empty one.

        ``known`` has those of its first prefixes. After an edit ``old`` is
        the table before it: from byte ``same`` on, ``data`` ends like the
        old bytes. Once as many tokens agree as the longest has bytes, the
        rest is the same.
        """
        last = list(known or [-1])
        beside = self._beside.get
        if known is None:
            done = 0
            for end, (rank, size) in self.ends.iter(data.decode("latin-1")):
                if end >= done:
                    before = last[end + 1 - size]
                    if before < 0 or (lasts := beside((before, rank))) or (lasts is None and self.beside(before, rank)):
                        last.append(rank)
                        done = end + 1
            return last
        start = max(len(last) - self.longest, 0)
        shift = len(data) + 1 - len(old) if old else 0
        agree = 0
        for end, (rank, size) in self.ends.iter(data[start:].decode("latin-1")):
            at = start + end + 1
            if at < len(last):
                continue  # the prefix has its token
            before = last[at - size]
            if before < 0 or self.beside(before, rank):
                last.append(rank)
                if old and at - self.longest >= same:
                    agree = agree + 1 if old[at - shift] == rank else 0
                    if agree == self.longest:
                        return last + old[at - shift + 1 :]
        return last

    def walk_back(self, last: list[int]) -> list[int]:
        """The ids of the whole from the last tokens of its prefixes."""
        ids, at, token = [], len(last) - 1, self.token
        while at:
            rank = last[at]
            ids.append(rank)
            at -= len(token[rank])
        ids.reverse()
        return ids

    @staticmethod
    def packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, match: str) -> bytes:
        data = match.encode("utf-8", "surrogatepass")
        whole = self.ranks.get(data)
        ids = self.packed(self.walk_back(self.last_tokens(data)) if whole is None else [whole])
        if len(match) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[match] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, self.matches(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.token.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@cache
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary in a file with a token in base64 and its rank in each line."""
    with open(path, "rb") as lines:
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


class EditedText:
    """A text whose ids stay exact while it is edited; each edit costs about as much as it changes."""

    def __init__(self, words: Vocabulary, text: str):
        self.words, self.text = words, text
        self.pattern = regex.compile(PATTERN)
        self.starts: list[int] = []
        self.tables: list[list[int]] = []
        self.replace(0, 0, "")

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in the place of the characters from ``start`` to before ``end``."""
        old_text, starts, tables = self.text, self.starts, self.tables
        self.text = text = old_text[:start] + new + old_text[end:]
        ends = [*starts[1:], len(old_text)]
        # A match depends on its own characters, on two more at most after it, and on three from its start.
        first = next((k for k, (a, b) in enumerate(zip(starts, ends)) if b + 2 > start or a + 3 > start), len(starts))
        shift = len(text) - len(old_text)
        later = {a + shift: k for k, a in enumerate(starts) if a >= end}
        head = starts[first] if first < len(starts) else (len(old_text) if starts else 0)
        self.starts, self.tables = starts[:first], tables[:first]
        for match in self.pattern.finditer(text, head):
            if match.start() >= start + len(new) and match.start() in later:
                k = later[match.start()]
                self.starts += [a + shift for a in starts[k:]]
                self.tables += tables[k:]
                return
            self.starts.append(match.start())
            data = match[0].encode()
            if match.start() == head and first < len(starts):
                self.tables.append(self._changed(old_text[head : ends[first]].encode(), tables[first], data))
            else:
                self.tables.append(self.words.last_tokens(data))

    def _changed(self, old: bytes, table: list[int], data: bytes) -> list[int]:
        """The table of ``data`` from that of ``old``, with which it shares its start and perhaps its end."""
        short = min(len(old), len(data))
        alike = next(k for k in count() if k == short or old[k] != data[k])
        tail = next(k for k in count() if k == short - alike or old[-1 - k] != data[-1 - k])
        return self.words.last_tokens(data, table[: alike + 1], table, len(data) - tail)

    def ids(self) -> list[int]:
        ends = [*self.starts[1:], len(self.text)]
        found: list[int] = []
        for a, b, table in zip(self.starts, ends, self.tables):
            whole = self.words.ranks.get(self.text[a:b].encode())
            found += self.words.walk_back(table) if whole is None else [whole]
        return found


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) of every whole text.

    ``path`` names the vocabulary's rank file. Strings of special tokens are
    ordinary text. A NULL or empty text has no ids. One row per input row,
    also of repeated ones; other columns are not read; an empty table gives
    an empty result. Time grows with the length of a text, also of one without spaces.
    """

    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(path)
        for batch in stream:
            ids = pa.array([words.encode(text.as_py()) for text in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=["doc_id", "ids"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(batches, rows.select("doc_id").schema.add("ids", "binary"))


def decode_documents(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes that its ``ids`` stand for."""

    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(path)
        for batch in stream:
            texts = pa.array([words.decode(ids.as_py()) for ids in batch.column("ids")], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(batches, StructType([*encoded.schema.fields, StructField("decoded", BinaryType())]))
