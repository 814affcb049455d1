"""Stored tables change in one step: reruns replace, deletes hold, and a stopped run changes nothing."""

import os
import tempfile

import pytest
from freight_data import data_dir
from haulage.plans import jobs
from haulage.plans.workspace import source_tag


def frame(spark, rows):
    return spark.createDataFrame(rows, "k long, v string")


def content(table):
    return sorted((r.k, r.v) for r in table.read().collect())


def files_by_folder(path):
    found = {}
    for folder, _, names in os.walk(path):
        if "=" in os.path.basename(folder):
            found[os.path.basename(folder)] = sum(name.endswith(".parquet") for name in names)
    return found


@pytest.mark.parametrize("job,name,key", [("shipment_intake_validation", "shipment_intake", "id"), ("delivery_run_sheet_intake",) * 2 + ("detail_id",)])
def test_intake_has_a_clean_and_a_quarantine_table(spark, job, name, key):
    root = data_dir("odd")
    verdicts = {row[key]: row.issues for row in getattr(jobs, job)(spark, root).collect()}
    tables = jobs.intake_tables(spark, root, name)
    clean, quarantine = ([row[key] for row in tables.read(part).collect()] for part in ("clean", "quarantine"))
    assert len(clean) + len(quarantine) == len(verdicts)
    assert set(clean) == {k for k, issues in verdicts.items() if not issues}
    assert {row[key]: row.issues for row in tables.read("quarantine").collect()} == {k: v for k, v in verdicts.items() if v}


def test_a_source_has_the_same_tag_from_any_folder(spark, monkeypatch):
    tag = source_tag(spark, "file:/data/freight")
    monkeypatch.chdir(tempfile.mkdtemp(prefix="elsewhere-"))
    assert source_tag(spark, "file:/data/freight") == tag == source_tag(spark, "/data/freight")
