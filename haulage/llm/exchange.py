"""Questions from blocks of documents to the owners of a key range, and the answers back.

A document often needs a corpus-wide fact about each of its keys: does this
fingerprint occur elsewhere, how often was this word pair seen. Moving every
key with its document to the key's owner and back costs two large shuffles.
Here the documents stay in blocks: a block sends its distinct keys to their
owners in one compact message each, the owners answer in the same order, and
the answers meet the block again. The blocks are a table bucketed by block,
so that the texts themselves are not shuffled.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.plans.workspace import shared_root


#: Texts of more bytes than this share a block with fewer others.
USUAL_BYTES = 1 << 13


def in_blocks(docs: DataFrame, bits: int = 12) -> DataFrame:
    """Store ``docs`` with a ``block`` column, bucketed by it, in the shared folder.

    A block is a run of up to 2^``bits`` rows that one task read, so nothing
    is shuffled. Rows whose ``text`` is up to 2^k times the usual size come
    in blocks of their own kind with 2^k times fewer rows, so a block has at
    most 2^``bits`` times the usual size, or a single text. Stored blocks are
    the same for every later step and retry.
    """
    spark = docs.sparkSession
    name = f"blocks_{uuid.uuid4().hex}"
    doublings = F.greatest(F.lit(0), F.ceil(F.log2(F.octet_length("text") / USUAL_BYTES)))
    kind = F.least(F.lit(bits), doublings).cast("int")
    run = F.call_function("shiftright", F.monotonically_increasing_id(), bits - kind)
    (
        docs.withColumn("block", run * 64 + kind)
        .write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block")
        .option("path", os.path.join(shared_root(spark), "llm", name))
        .option("compression", "zstd")
        .saveAsTable(name)
    )
    blocks = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # from the catalogue only: the files are external to it
    return blocks


def ask_owners(
    blocks: DataFrame,
    question: Callable[[pa.Table], Iterable[tuple[int, bytes]]],
    answer: Callable[[list[bytes]], list[bytes]],
) -> DataFrame:
    """The owners' answers to every block: ``block, owner, answer``.

    ``question(rows)`` gives the messages of one block, at most one for each
    owner; ``answer(messages)`` gets all messages to one owner and returns
    as many answers in the same order.
    """

    def send(rows: pa.Table) -> pa.Table:
        letters = list(question(rows))
        block = rows["block"][0].as_py()
        return pa.table(
            {
                "owner": pa.array([owner for owner, _ in letters], pa.int32()),
                "block": pa.array([block] * len(letters), pa.int64()),
                "message": pa.array([message for _, message in letters], pa.binary()),
            }
        )

    def reply(letters: pa.Table) -> pa.Table:
        answers = pa.array(answer(letters["message"].to_pylist()), pa.binary())
        return pa.table({"block": letters["block"], "owner": letters["owner"], "answer": answers})

    letters = blocks.groupBy("block").applyInArrow(send, "owner int, block long, message binary")
    return letters.groupBy("owner").applyInArrow(reply, "block long, owner int, answer binary")


def with_answers(
    blocks: DataFrame, answers: DataFrame, conclude: Callable[[pa.Table, dict[int, bytes]], pa.Table], schema: str
) -> DataFrame:
    """``conclude(rows, {owner: answer})`` for every block."""

    def meet(rows: pa.Table, replies: pa.Table) -> pa.Table:
        return conclude(rows, dict(zip(replies["owner"].to_pylist(), replies["answer"].to_pylist())))

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(meet, schema)


def owner_slices(keys: np.ndarray, owners: int, bits: int = 64) -> list[slice]:
    """Each owner's slice of sorted unsigned ``keys`` of ``bits`` bits."""
    starts = np.array([(i << bits) // owners for i in range(owners)], dtype=np.uint64)
    cuts = [*np.searchsorted(keys, starts).tolist(), len(keys)]
    return [slice(a, b) for a, b in zip(cuts, cuts[1:])]


def owner_parts(keys: np.ndarray, bits: int) -> dict[int, slice]:
    """The slices of sorted 64-bit ``keys`` by owner, the leading ``bits`` of a key; only owners that get any."""
    owners, starts = np.unique(keys >> np.uint64(63 - bits) >> np.uint64(1), return_index=True)
    return {owner: slice(a, b) for owner, a, b in zip(owners.tolist(), starts, [*starts[1:], len(keys)])}
