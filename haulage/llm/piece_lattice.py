"""SentencePiece segmentation of texts of any length, by the model's own method.

A model that merges pairs is applied to stretches of text that no piece
crosses, so that its merges are those of the whole text.

A unigram model is applied by a max-plus parallel scan. Its best segmentation is the one whose pieces' scores add up highest. A giant
text is split into chunks. A piece may cross a boundary, so a boundary has a
state: how many characters of the next chunk the last piece takes. Each chunk
yields a matrix of best scores from entry state to exit state; matrices are
combined by the associative (max, +) product; once the best states are known,
every chunk is segmented on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from haulage.llm.scratch import stored

#: Characters in a chunk; texts up to this length are one chunk.
CHUNK = 8192
#: A chunk ends before the last space among its last characters, if there is one: no piece crosses it.
SPARE = 256
#: Encoded chunks in one batch of rows.
ROWS = 500
#: Chunks whose matrices one task combines.
SPAN = 256
SPACE = "▁"
NOWHERE = -np.inf
ENCODED = "doc_id long, chunk int, ids array<int>, restored boolean"


class Pieces:
    """A SentencePiece model for prepared texts, and its vocabulary with scores (for merges, their order)."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.scored = spec.trainer_spec.model_type == spec.trainer_spec.UNIGRAM
        spec.normalizer_spec.add_dummy_prefix = False
        spec.normalizer_spec.remove_extra_whitespaces = False
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        self.scores = {p.piece: p.score for p in spec.pieces if p.type == p.NORMAL}
        self.unknown = min(self.scores.values()) - 10
        self.longest = max(map(len, self.scores))

    def steps(self, text: str, start: int) -> Iterator[tuple[int, float]]:
        """Where a piece that starts at ``start`` may end, and its score. A character without a piece is spelled in bytes."""
        if text[start] not in self.scores:
            yield start + 1, self.unknown
        for end in range(start + 1, min(start + self.longest, len(text)) + 1):
            score = self.scores.get(text[start:end])
            if score is not None:
                yield end, score

    def crossing(self, text: str, at: int) -> list[int]:
        """The states of the boundary ``at``: how far pieces that start before it reach beyond it, and 0."""
        begins = range(max(0, at - self.longest + 1), at)
        return sorted({0} | {end - at for start in begins for end, _ in self.steps(text, start) if end > at})

    def merged(self, text: str) -> Iterator[tuple[list[int], bool]]:
        """The ids of each chunk of a prepared text by the model's merges, and whether they give the chunk back.

        A stretch without a place that no piece crosses is merged as a whole,
        however long it is, and then dealt out in chunks.
        """
        inner = [at for at in chunk_bounds(text)[1:-1] if self.crossing(text, at) == [0]]
        for start, end in zip([0, *inner], [*inner, len(text)]):
            part = text[start:end]
            if len(part) <= CHUNK:
                yield self.checked(self.processor.encode(part), part)
                continue
            found = self.processor.encode(part, out_type=str)
            ids, begin, at = [], 0, 0
            for piece, number in zip(found, self.processor.piece_to_id(found)):
                spelled = self.processor.is_byte(number)
                inside = spelled and 0x80 <= int(piece[3:5], 16) < 0xC0  # not the first byte of its character
                if at - begin >= CHUNK and not inside:
                    yield self.checked(ids, part[begin:at])
                    ids, begin = [], at
                ids.append(number)
                at += not inside if spelled else len(piece)
            yield self.checked(ids, part[begin:])

    def checked(self, ids: list[int], text: str) -> tuple[list[int], bool]:
        return ids, self.processor.decode(ids) == text.replace(SPACE, " ")

    def matrix(self, text: str, start: int, end: int) -> np.ndarray:
        """Best scores from each entry state at ``start`` to each exit state at ``end``."""
        entries, exits = self.crossing(text, start), self.crossing(text, end)
        found = np.full((self.longest, self.longest), NOWHERE)
        best = np.full((end - start + self.longest + 1, self.longest), NOWHERE)
        for entry in entries:
            best[entry, entry] = 0
        for at in range(end - start):
            for to, score in self.steps(text, start + at):
                np.maximum(best[to - start], best[at] + score, out=best[to - start])
        for out in exits:
            found[:, out] = best[end - start + out]
        return found


@cache
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


def times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The (max, +) product."""
    return (a[:, :, None] + b[None, :, :]).max(1)


def best_states(matrices: list[np.ndarray], entry: int, end: int) -> list[int]:
    """The states at all boundaries of consecutive matrices on the best way from ``entry`` to ``end``."""
    ahead = [np.where(np.arange(len(matrices[0])) == entry, 0, NOWHERE)]
    for matrix in matrices:
        ahead.append((ahead[-1][:, None] + matrix).max(0))
    states = [end]
    for scores, matrix in zip(reversed(ahead[:-1]), reversed(matrices)):
        states.append(int(np.argmax(scores + matrix[:, states[-1]])))
    return states[::-1]


def chunk_bounds(text: str) -> list[int]:
    """Where the chunks of a prepared text begin, and its end."""
    bounds = [0]
    while len(text) - bounds[-1] > CHUNK:
        end = bounds[-1] + CHUNK
        space = text.rfind(SPACE, end - SPARE, end)
        while space > 0 and text[space - 1] == SPACE:  # a run of spaces may be one piece
            space -= 1
        bounds.append(space if space > end - SPARE else end)
    return [*bounds, len(text)]


def prepared(text: str | None) -> str:
    """The text as the library writes it before it looks for pieces."""
    return SPACE + text.replace(" ", SPACE) if text else ""


def _encode_by_merges(docs: DataFrame, model: bytes) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for batch in batches:
            rows = (
                (doc_id.as_py(), k, ids, same)
                for doc_id, text in zip(*batch.columns)
                for k, (ids, same) in enumerate(pieces.merged(prepared(text.as_py())))
            )
            while some := list(islice(rows, ROWS)):
                columns = [pa.array(x, kind) for x, kind in zip(zip(*some), (pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.bool_()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "chunk", "ids", "restored"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, ENCODED)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Piece ids of every whole text: ``doc_id, chunk, ids, restored``, one row per chunk.

    The ids of a document are those of its chunks in order, and the same as
    the library gives for the whole text. ``restored`` says
    that decoding the chunk gives its text back. ``model`` is the content of
    a SentencePiece model file. As that library does it, a text is prefixed
    with a space; a NULL or empty text is one chunk without ids. Rows that
    repeat an id give their chunks each.
    """
    if not _pieces(model).scored:
        return _encode_by_merges(docs, model)
    longest = _pieces(model).longest

    def settled(text: str, start: int, end: int) -> bool:
        """No piece crosses either end, so the chunk's segmentation does not depend on its neighbours."""
        pieces = _pieces(model)
        return pieces.crossing(text, start) == pieces.crossing(text, end) == [0]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                for row, doc_id, text in zip(*(c.slice(at, 500).to_pylist() for c in batch.columns)):
                    text = prepared(text)
                    bounds = chunk_bounds(text)
                    for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
                        alone = len(bounds) == 2 or settled(text, a, b)
                        low, high = (a, b) if alone else (max(0, a - longest), b + longest)
                        rows.append((row, doc_id, k, alone, text[low:high], a - low, b - low))
                columns = [pa.array(x, f.type) for x, f in zip(zip(*rows), chunk_fields)]
                yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in chunk_fields])

    chunk_fields = pa.schema(
        {
            "row": pa.int64(),
            "doc_id": pa.int64(),
            "chunk": pa.int32(),
            "settled": pa.bool_(),
            "text": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
        }
    )
    chunks = stored(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(
            split, "row long, doc_id long, chunk int, settled boolean, text string, start int, end int"
        )
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_pieces(model).matrix(*x).tobytes() for x in zip(*(batch[c].to_pylist() for c in ("text", "start", "end")))]
            yield pa.RecordBatch.from_arrays([batch["row"], batch["chunk"], pa.array(found, pa.binary())], ["row", "chunk", "matrix"])

    def read(table: pa.Table) -> tuple[pa.Table, list[np.ndarray]]:
        table = table.sort_by("chunk")
        return table, [np.frombuffer(x, float).reshape(longest, longest) for x in table["matrix"].to_pylist()]

    def combine(span: pa.Table) -> pa.Table:
        table, matrices = read(span)
        return pa.table({"row": table["row"][:1], "chunk": table["span"][:1], "matrix": [reduce(times, matrices).tobytes()]})

    def between(spans: pa.Table) -> pa.Table:
        table, matrices = read(spans)
        states = best_states(matrices, 0, 0)
        return pa.table({"row": table["row"], "span": table["chunk"], "entry": states[:-1], "exit": states[1:]})

    def within(span: pa.Table, ends: pa.Table) -> pa.Table:
        table, matrices = read(span)
        states = best_states(matrices, ends["entry"][0].as_py(), ends["exit"][0].as_py())
        return pa.table({"row": table["row"], "chunk": table["chunk"], "entry": states[:-1], "exit": states[1:]})

    # Between two runs of unsettled chunks the state is 0, so that the settled ones can be left out of the products.
    measured = chunks.where("NOT settled").select("row", "chunk", "text", "start", "end")
    matrices = stored(
        measured.mapInArrow(measure, "row long, chunk int, matrix binary").withColumn("span", F.floor(F.col("chunk") / SPAN))
    )
    spans = matrices.groupBy("row", "span").applyInArrow(combine, "row long, chunk long, matrix binary")
    ends = spans.groupBy("row").applyInArrow(between, "row long, span long, entry long, exit long")
    states = matrices.groupBy("row", "span").cogroup(ends.groupBy("row", "span")).applyInArrow(
        within, "row long, chunk int, entry long, exit long"
    )

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _pieces(model).processor
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [t[a:b] for t, a, b in zip(*(part[c].to_pylist() for c in ("text", "start", "end")))]
                ids = processor.encode(texts, num_threads=1)
                back = processor.decode(ids, num_threads=1)
                same = [text.replace(SPACE, " ") == again for text, again in zip(texts, back)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["chunk"], pa.array(ids, pa.list_(pa.int32())), pa.array(same)],
                    ["doc_id", "chunk", "ids", "restored"],
                )

    alone = chunks.where("settled").select("doc_id", "chunk", "text", "start", "end")
    moved = [(F.col(a) + F.col(b)).cast("int").alias(a) for a, b in (("start", "entry"), ("end", "exit"))]
    joined = chunks.where("NOT settled").join(states, ["row", "chunk"]).select("doc_id", "chunk", "text", *moved)
    return alone.unionByName(joined).mapInArrow(segment, ENCODED)


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """The texts, by chunk: ``doc_id, chunk, text``, from ``doc_id, chunk, ids``; the first loses the added space."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _pieces(model).processor
        for batch in batches:
            texts = processor.decode([ids or [] for ids in batch["ids"].to_pylist()], num_threads=1)
            texts = [text if chunk else text[1:] for text, chunk in zip(texts, batch["chunk"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["chunk"], pa.array(texts, pa.string())], ["doc_id", "chunk", "text"])

    return encoded.select("doc_id", "chunk", "ids").mapInArrow(decode, "doc_id long, chunk int, text string")
