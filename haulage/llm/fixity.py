"""Fixity audit of archive replicas by Merkle trees over offset ranges.

Every record is hashed, then every range of offsets of an archive file over
its records in order, then ranges of ranges up to one root per file. Two
replicas are compared from the roots down, and only the children of nodes
that differ are looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulage.llm.scratch import stored

REPLICAS = ("first", "second")


def _tree_hash(order: Column, digest: Column, replica: str) -> Column:
    """One hash over the digests of a replica in their order; NULL if it has none."""
    parts = F.array_sort(F.collect_list(F.when(digest.isNotNull(), F.struct(order.alias("at"), digest.alias("digest")))))
    text = F.concat_ws("\n", F.transform(parts, lambda x: F.concat_ws(" ", x["at"].cast("string"), x["digest"])))
    return F.when(F.size(parts) > 0, F.sha2(text, 256)).alias(replica)


def audit_replicas(first: DataFrame, second: DataFrame, span: int = 1 << 18, fan_out: int = 16) -> DataFrame:
    """Records that two replicas of archive files do not share.

    Either replica has ``archive, offset, record`` (binary), with the offsets
    that the archives' index records. One row per damaged place: ``archive,
    offset, first_sha256, second_sha256`` and ``damage``: ``changed``, or
    ``missing in first`` / ``second``. A leaf range holds the records that
    start within ``span`` bytes. A NULL record is hashed as empty; records
    that repeat an archive and offset are compared as a sorted set. Equal or
    empty replicas give no rows.
    """
    hashed = [
        replica.select(
            F.lit(name).alias("replica"),
            F.coalesce("archive", F.lit("")).alias("archive"),
            F.coalesce(F.col("offset").cast("long"), F.lit(-1)).alias("offset"),
            F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit(b"")), 256).alias("digest"),
        )
        for name, replica in zip(REPLICAS, (first, second))
    ]
    records = stored(hashed[0].unionByName(hashed[1]))

    def of(replica: str) -> Column:
        return F.when(F.col("replica") == replica, F.col("digest"))

    last = records.agg(F.max("offset")).first()[0] or 0
    node = F.floor(F.greatest("offset", F.lit(0)) / span)
    levels = [
        stored(records.groupBy("archive", node.alias("node")).agg(*(_tree_hash(F.col("offset"), of(x), x) for x in REPLICAS)))
    ]
    width = last // span
    while width:
        width //= fan_out
        up = levels[-1].withColumns({"child": F.col("node"), "node": F.floor(F.col("node") / fan_out)})
        levels.append(
            stored(up.groupBy("archive", "node").agg(*(_tree_hash(F.col("child"), F.col(x), x) for x in REPLICAS)))
        )

    def differing(nodes: DataFrame) -> DataFrame:
        return nodes.where(~F.col("first").eqNullSafe(F.col("second"))).select("archive", "node")

    found = differing(levels.pop())
    while levels:
        below = levels.pop().withColumn("parent", F.floor(F.col("node") / fan_out))
        found = differing(below.join(found.withColumnRenamed("node", "parent"), ["archive", "parent"], "left_semi"))
    suspects = records.withColumn("node", node).join(found, ["archive", "node"], "left_semi")
    digests = [F.concat_ws(" ", F.array_sort(F.collect_set(of(x)))).alias(f"{x}_sha256") for x in REPLICAS]
    a, b = F.col("first_sha256"), F.col("second_sha256")
    return (
        suspects.groupBy("archive", "offset")
        .agg(*digests)
        .where(a != b)
        .withColumn("damage", F.when(a == "", "missing in first").when(b == "", "missing in second").otherwise("changed"))
    )
