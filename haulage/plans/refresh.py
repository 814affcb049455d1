"""Keep a stored copy of the shipment report current by merging changes.

The report is recomputed from the current inputs, and a fingerprint of
every row is compared with the fingerprints stored beside the rows. Only
rows whose fingerprint changed are rewritten, and rows of shipments that
are no longer active are deleted; the stored table is bucketed by
shipment_id, so a run rewrites only the buckets its changes fall in.

Restarts: the recomputed report is stored, together with the state of the
input files it was made from, before it is merged in one atomic commit. A run
that was stopped in between merges the stored report and does not compute it
again. A rerun with unchanged inputs finds no changed fingerprint and writes
nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.config import DEFAULT_AS_OF, DEFAULT_RULES
from haulage.operators import report
from haulage.plans.stored_table import KeyedTable, StoredTable
from haulage.plans.workspace import source_location
from haulage.sources import Tables

KEY = "shipment_id"
FINGERPRINT = "_fingerprint"


def fingerprint(columns) -> F.Column:
    """SHA-256 of the row's JSON form; NULL fields are left out, so they differ from empty values."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def input_state(df: DataFrame, *settings) -> str:
    """A short name for the input files of ``df``, with their sizes and times, and the settings."""
    spark = df.sparkSession
    at, conf = spark.sparkContext._jvm.org.apache.hadoop.fs.Path, spark.sparkContext._jsc.hadoopConfiguration()
    state = [repr(settings)]
    for name in sorted(df.inputFiles()):
        path = at(spark.sparkContext._jvm.java.net.URI(name))
        status = path.getFileSystem(conf).getFileStatus(path)
        state.append(f"{name} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(state).encode()).hexdigest()[:16]


def report_changes(fresh: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``fresh`` that are new or changed, and keys of ``stored`` that are gone.

    Both sides carry the fingerprint column; only the key and fingerprint of
    the stored side are read.
    """
    stored_keys = stored.select(KEY, FINGERPRINT)
    changed = fresh.join(stored_keys, [KEY, FINGERPRINT], "left_anti")
    gone = stored_keys.select(KEY).join(fresh.select(KEY), KEY, "left_anti")
    return changed, gone


def refresh_report(spark: SparkSession, tables: Tables, path: str, as_of=DEFAULT_AS_OF, rules=DEFAULT_RULES) -> DataFrame:
    """Bring the report table at ``path`` up to date and return its content."""
    columns = list(report.REPORT_COLUMNS)
    table = KeyedTable(spark, path, [KEY])
    fresh = report.shipment_metrics(tables, as_of=as_of, rules=rules)
    computed = StoredTable(spark, f"{path}_computed/{input_state(fresh, as_of, rules)}")
    if not computed.exists():
        computed.replace_all(fresh.withColumn(FINGERPRINT, fingerprint(columns)))
    fresh = computed.read()
    if not table.exists():
        table.replace_all(fresh)
    else:
        changed, gone = report_changes(fresh, table.read())
        if changed.limit(1).count() or gone.limit(1).count():
            table.upsert(changed, deletes=gone)
    return table.read().select(*columns)


def shipment_metrics_refresh(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The stored report for the source folder ``root``, merged up to date."""
    path = source_location(spark, root, "shipment_metrics_current")
    return refresh_report(spark, Tables(spark, root), path, as_of)
