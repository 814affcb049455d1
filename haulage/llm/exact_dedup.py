"""Exact duplicates by an exchange of Golomb-coded fingerprints.

Every block of documents sends the sorted fingerprints of its texts to their owners,
Golomb-Rice coded. An owner answers with a bitmap of the fingerprints that
occur more than once. Only the suspects' texts are then shuffled, grouped by
their bytes; all other texts stay in their blocks.
"""

from __future__ import annotations

import hashlib
import pickle

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.llm.exchange import ask_owners, in_blocks, owner_slices, with_answers
from haulage.llm.scratch import ROW, numbered, one_of_each, stored

#: Bits of a fingerprint beyond the log2 of the number of documents: one unique text in 2^12 is a false suspect.
SPARE_BITS = 12
#: Fingerprints that one owner is meant to hold.
PER_OWNER = 4_000_000


def rice_encode(values: np.ndarray) -> bytes:
    """Sorted distinct unsigned integers as Golomb-Rice coded gaps.

    The unary quotients and the fixed-width remainders are two bit streams,
    so that both are decoded without a loop over the values.
    """
    if not len(values):
        return pickle.dumps((0, 0, b"", b""))
    gaps = np.diff(values, prepend=np.uint64(0))
    width = max(0, int(int(values[-1]) // len(values)).bit_length() - 1)
    quotients = (gaps >> np.uint64(width)).astype(np.int64)
    unary = np.ones(int(quotients.sum()) + len(gaps), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 0
    places = np.arange(width, dtype=np.uint64)
    rest = ((gaps[:, None] >> places) & np.uint64(1)).astype(np.uint8)
    return pickle.dumps((len(gaps), width, np.packbits(unary).tobytes(), np.packbits(rest).tobytes()))


def rice_decode(coded: bytes) -> np.ndarray:
    """The integers that ``rice_encode`` got."""
    n, width, unary, rest = pickle.loads(coded)
    if not n:
        return np.empty(0, np.uint64)
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)) == 0)[:n]
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(width)
    bits = np.unpackbits(np.frombuffer(rest, np.uint8), count=n * width).reshape(n, width)
    for place in range(width):
        gaps |= bits[:, place].astype(np.uint64) << np.uint64(place)
    return np.cumsum(gaps, dtype=np.uint64)


def _repeated(messages: list[bytes]) -> list[bytes]:
    """For each message, the bitmap of its fingerprints that other messages or the sender itself repeat."""
    parts = []
    for message in messages:
        coded, twice = pickle.loads(message)
        keys = rice_decode(coded)
        parts.append((keys, np.unpackbits(np.frombuffer(twice, np.uint8), count=len(keys)).astype(bool)))
    every = np.sort(np.concatenate([keys for keys, _ in parts]))
    shared = every[1:][every[1:] == every[:-1]]
    answers = []
    for keys, twice in parts:
        if len(shared):
            at = np.minimum(np.searchsorted(shared, keys), len(shared) - 1)
            twice = twice | (shared[at] == keys)
        answers.append(np.packbits(twice).tobytes())
    return answers


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are the same bytes after lower-casing A-Z.

    One row per input row: ``doc_id, keep_id, group_size, kept,
    text_sha256``. The row with the largest id of a group stays. A NULL text
    counts as empty, NULL ids lose to any other id, and rows that repeat an
    id and its text are kept or dropped together. An empty table gives an
    empty result; other columns of ``docs`` are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    source = in_blocks(docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text")))
    total = source.count()
    bits = min(64, max(1, total).bit_length() + SPARE_BITS)
    owners = 1 + total // PER_OWNER
    shift = 64 - bits

    def fingerprints(rows: pa.Table) -> np.ndarray:
        marks = (xxhash.xxh3_64_intdigest(text.as_py().lower()) >> shift for text in rows["text"])
        return np.fromiter(marks, np.uint64, len(rows))

    def question(rows: pa.Table):
        keys, counts = np.unique(fingerprints(rows), return_counts=True)
        for owner, part in enumerate(owner_slices(keys, owners, bits)):
            if len(keys[part]):
                yield owner, pickle.dumps((rice_encode(keys[part]), np.packbits(counts[part] > 1).tobytes()))

    def judge(rows: pa.Table, bitmaps: dict[int, bytes]) -> pa.Table:
        marks = fingerprints(rows)
        keys = np.unique(marks)
        parts = owner_slices(keys, owners, bits)
        suspect = np.zeros(len(keys), bool)
        for owner, bitmap in bitmaps.items():
            suspect[parts[owner]] = np.unpackbits(np.frombuffer(bitmap, np.uint8), count=len(keys[parts[owner]]))
        again = suspect[np.searchsorted(keys, marks)].tolist()
        texts = [text.as_py().lower() for text in rows["text"]]  # bytes.lower() changes A-Z only
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "text_sha256": [hashlib.sha256(text).hexdigest() for text in texts],
                "suspect": pa.array([text if twice else None for text, twice in zip(texts, again)], pa.binary()),
            }
        )

    answers = ask_owners(source, question, _repeated)
    rows = stored(with_answers(source, answers, judge, "doc_id long, text_sha256 string, suspect binary"))
    groups = (
        rows.where(F.col("suspect").isNotNull())
        .groupBy("text_sha256", "suspect")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .drop("suspect")
    )
    return rows.drop("suspect").join(groups, "text_sha256", "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.when(F.col("group_size").isNull(), True)
        .otherwise(F.col("doc_id").eqNullSafe(F.col("keep_id")))
        .alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, that of the largest id; all columns kept."""
    rows = numbered(docs)
    found = exact_duplicates(rows, ROW).where(~F.col("kept"))
    return one_of_each(rows, found.select(F.col("doc_id").alias(ROW), F.col("keep_id").alias("label")), largest=True)
