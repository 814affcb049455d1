"""Best-fit packing of tokenised documents into sequences, in rounds.

The pieces, without their texts, are spread over the tasks by a hash, so that
long ones meet the short ones that fill their room wherever they were stored.
Each task packs its own pieces best-fit and emits the nearly full sequences.
The underfull ones of all tasks are items of a second round. Only how many
there are of each length is added up; best fit over these counts says which
lengths go together, and each item finds its sequence by its length and rank,
so that no task ever gathers them.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulage.llm.scratch import stored

#: How the vocabulary splits text before it merges bytes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A sequence with at most this share of its room left is nearly full.
SLACK = 1 / 256
#: Pieces that one task of the first round packs, about.
PER_TASK = 20_000
#: Strings that the vocabulary takes for one token wherever they stand.
SPECIAL = {"<|endoftext|>": 50256}
#: Ranks of one length, at most.
RANKS = 1 << 48

PIECE = "struct<doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,offset:bigint>"
CUT = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
COLUMNS = {**CUT, "offset": pa.int64()}


@cache
def byte_bpe(folder: str) -> tiktoken.Encoding:
    """The 50k byte-level BPE vocabulary in ``folder``; ``encode_ordinary`` takes special tokens for ordinary text."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


def cut(doc_id: int | None, ids: np.ndarray, room: int) -> list[dict]:
    """A document's pieces: all of length ``room`` but the first, which takes what is over."""
    over = len(ids) % room
    starts = [*([0] if over else []), *range(over, len(ids), room)]
    ends = [*starts[1:], len(ids)]
    return [
        {"doc_id": doc_id, "piece": k, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[a:b].tobytes())}
        for k, (a, b) in enumerate(zip(starts, ends))
    ]


def best_fit(items: Iterable[tuple[int, list]], room: int) -> list[tuple[int, list]]:
    """Put items (length, pieces) into sequences: longest first, each where it leaves the least room.

    Open sequences are kept by the room they have left, and a bit set says
    which amounts of room exist, so that an item is placed in constant time.
    """
    by_room: list[list] = [[] for _ in range(room + 1)]
    free = 0
    for length, pieces in sorted(items, key=lambda item: -item[0]):
        fitting = free >> length << length
        if fitting:
            left = (fitting & -fitting).bit_length() - 1
            target = by_room[left].pop()
            if not by_room[left]:
                free ^= 1 << left
            target.extend(pieces)
        else:
            left, target = room, list(pieces)
        by_room[left - length].append(target)
        free |= 1 << (left - length)
    return [(room - left, pieces) for left, some in enumerate(by_room) for pieces in some]


class Merges:
    """Best fit over counts: where each of many items of few lengths goes.

    ``counts`` has the number of items of each length. Sequences with the
    same room left are handled together, so the work depends on the lengths only.
    """

    def __init__(self, counts: dict[int, int], room: int):
        starts, places = [], []
        by_room: list[list[tuple[int, int]]] = [[] for _ in range(room + 1)]  # (first sequence, how many)
        self.sequences = 0
        for length in sorted(counts, reverse=True):
            rank, left = 0, counts[length]
            while left:
                space = next((r for r in range(length, room + 1) if by_room[r]), room)
                if not by_room[space]:
                    opened = -(-left // (room // length))
                    by_room[room].append((self.sequences, opened))
                    self.sequences += opened
                each = space // length  # items that fill a sequence one after the other
                first, some = by_room[space].pop()
                taken = min(some, left // each) or 1
                placed = min(taken * each, left)
                starts.append(length * RANKS + rank)
                places.append((rank, each, first, room - space))
                by_room[space - placed // taken * length].append((first, taken))
                if some > taken:
                    by_room[space].append((first + taken, some - taken))
                rank, left = rank + placed, left - placed
        self.starts = np.array(starts, np.int64)
        self.order = np.argsort(self.starts)
        self.places = np.array(places, np.int64).reshape(-1, 4)

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence of each item, and where it starts there."""
        at = np.searchsorted(self.starts, length * RANKS + rank, "right", sorter=self.order) - 1
        first_rank, each, sequence, start = self.places[self.order[at]].T
        return sequence + (rank - first_rank) // each, start + (rank - first_rank) % each * length


def pack_documents(docs: DataFrame, folder: str, room: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack the token ids of every document into sequences of at most ``room`` tokens.

    A document is its ids by the byte-level BPE vocabulary in ``folder`` and
    then ``end_id``; only documents longer than ``room`` are cut. One row per
    piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    A NULL or empty text is its end token alone; a special token's string in
    a text is that token. Equal documents are packed one by one; an empty
    table gives an empty result.
    """
    near = room - int(room * SLACK)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_bpe(folder)
        for batch in batches:
            found = []
            for row, doc_id, text in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2)):
                ids = np.array([*encoding.encode(text.as_py() or "", allowed_special="all"), end_id], "<u4")
                found += [{"row": row, **piece} for piece in cut(doc_id, ids, room)]
            yield pa.RecordBatch.from_pylist(found, pa.schema({"row": pa.int64(), **CUT}))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = best_fit(((piece["length"], [piece]) for batch in batches for piece in batch.to_pylist()), room)
        part, rank = TaskContext.get().partitionId(), Counter()
        for at in range(0, len(sequences), 5_000):
            some = sequences[at : at + 5_000]
            ranks = []
            for filled, pieces in some:
                ranks.append(rank[filled])
                rank[filled] += 1
                place = 0
                for piece in pieces:
                    piece["offset"] = place
                    place += piece["length"]
            yield pa.RecordBatch.from_pydict(
                {
                    "done": pa.array([filled >= near for filled, _ in some]),
                    "part": pa.array([part] * len(some), pa.int32()),
                    "filled": pa.array([filled for filled, _ in some], pa.int64()),
                    "rank": pa.array(ranks, pa.int64()),
                    "pieces": pa.array([pieces for _, pieces in some], pa.list_(pa.struct(COLUMNS.items()))),
                }
            )

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    pieces = stored(rows.mapInArrow(tokenise, "row long, doc_id long, piece int, start long, length long, ids_crc32 long"))
    spread = pieces.repartition(1 + pieces.count() // PER_TASK, "row", "piece").drop("row")
    packed = stored(spread.mapInArrow(pack, f"done boolean, part int, filled bigint, rank bigint, pieces array<{PIECE}>"), "done")

    underfull = packed.where("NOT done")
    counts = underfull.groupBy("filled", "part").count()
    lengths = counts.groupBy("filled").agg(F.sum("count")).collect()  # as many rows as a sequence has tokens, at most
    merges = Merges(dict(map(tuple, lengths)), room)
    earlier = Window.partitionBy("filled").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("filled", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, start = merges.place(*(batch.column(c).to_numpy() for c in ("filled", "rank")))
            yield pa.RecordBatch.from_arrays([pa.array(-1 - sequence), pa.array(start), batch.column("pieces")], names=["sequence_id", "at", "pieces"])

    ranked = underfull.join(before, ["filled", "part"]).select("filled", (F.col("rank") + F.col("before")).alias("rank"), "pieces")
    merged = ranked.mapInArrow(place, f"sequence_id long, at long, pieces array<{PIECE}>")
    full = packed.where("done").select(F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("at"), "pieces")
    return full.unionByName(merged).select("sequence_id", "at", F.inline("pieces")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", (F.col("at") + F.col("offset")).alias("offset")
    )
