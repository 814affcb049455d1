"""Where jobs keep the tables they write.

Stored tables live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never on a machine-local path. A session
without that setting gets one only in local mode, as in tests.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
#: The shared folder of each running application.
_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints; the same for a whole application."""
    context = spark.sparkContext
    if context.applicationId not in _ROOTS:
        root = spark.conf.get(CHECKPOINT_KEY, None)
        if not root:
            if not context.master.startswith("local"):
                raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by the cluster")
            root = tempfile.mkdtemp(prefix="haulage-")
        context.setCheckpointDir(root)
        _ROOTS[context.applicationId] = root
    return _ROOTS[context.applicationId]


def cut_lineage(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept in the shared folder."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def table_location(spark: SparkSession, *parts: str) -> str:
    """A stable path for one stored table below the shared folder."""
    return os.path.join(shared_root(spark), "haulage", *parts)


def source_tag(spark: SparkSession, root: str) -> str:
    """A short folder name for one source folder, the same wherever the driver runs."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return hashlib.sha1(files.makeQualified(path).toString().encode()).hexdigest()[:12]


def source_location(spark: SparkSession, root: str, *parts: str) -> str:
    """A stable path for a table derived from the source folder ``root``.

    Tables derived from different source folders never share a path.
    """
    return table_location(spark, source_tag(spark, root), *parts)
