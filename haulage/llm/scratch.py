"""Intermediate tables in the folder that the cluster shares, and filters by document."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.plans.workspace import shared_root

#: The column of stored row numbers.
ROW = "_row_number"
#: Ids are broadcast up to this number (8 bytes each), beyond it they are joined by shuffle.
BROADCAST_IDS = 4_000_000


def stored(df: DataFrame, *by: str) -> DataFrame:
    """Write ``df`` once to a new table in the shared folder, partitioned ``by`` columns, and read it back.

    The table cuts the lineage: if an executor is lost later, its rows are
    read again and not computed again. Each call writes a folder of its own.
    """
    spark = df.sparkSession
    path = os.path.join(shared_root(spark), "llm", uuid.uuid4().hex)
    df.write.partitionBy(*by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def without(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose ``key`` is not among ``ids`` (one column of that name).

    The ids are broadcast only after they have been counted; a longer list
    is joined by shuffle. Rows with a NULL key stay.
    """
    ids = ids.select(key)
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, key, "left_anti").select(docs.columns)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs``, stored with a number for each row in the column ``ROW``: ids may be NULL or repeat."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()))


def one_of_each(rows: DataFrame, repeats: DataFrame, largest: bool) -> DataFrame:
    """``rows`` (from ``numbered``) with one row of each group, without the row numbers.

    ``repeats`` has ``ROW`` and ``label``, the number of the row that names
    the group, for all members but that one. The row with the largest or
    smallest ``doc_id`` stays, of several the one with such a row number; a
    NULL id loses to any other.
    """
    repeats = stored(repeats.select(ROW, "label"))
    members = repeats.unionByName(repeats.select(F.col("label").alias(ROW), "label").distinct())
    place = F.struct(F.col("doc_id").isNotNull() == F.lit(largest), F.col("doc_id"), F.col(ROW).alias("at"))
    best = (F.max if largest else F.min)(place)
    stay = rows.select(ROW, "doc_id").join(members, ROW).groupBy("label").agg(best.alias("best")).select(F.col("best.at").alias(ROW))
    return without(rows, stored(without(members, stored(stay), ROW)), ROW).drop(ROW)
