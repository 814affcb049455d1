"""Readers for the freight tables.

A table named ``t`` lives at ``<root>/t.parquet`` (a file or a folder of
parquet parts). It is always read with its declared schema from
``haulage.sources.schemas``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from haulage.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one freight table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the twelve tables under one folder.

    ``tables.fct_shipment`` returns the DataFrame; each table is defined
    once per ``Tables`` object so repeated use shares one logical scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        """Build from in-memory DataFrames (tests, streams, other sources)."""
        tables = cls(spark, "")
        tables._frames.update(frames)
        return tables
