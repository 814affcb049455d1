"""Streaming jobs: rows arrive in parts, out of order and repeated; a
second run resumes from the checkpoint. The final table must equal the
batch job over everything that arrived."""

import os
import tempfile
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import assert_same
from freight_data import data_dir, duck
from haulage.operators import history_sql
from haulage.plans import jobs
from haulage.sources import SCHEMAS


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _arrow_schema(spark, name):
    return spark.createDataFrame([], SCHEMAS[name]).toArrow().schema


def _write_part(spark, folder, name, frame, part):
    path = os.path.join(folder, f"{name}.parquet")
    os.makedirs(path, exist_ok=True)
    table = pa.Table.from_pandas(frame, preserve_index=False).select(_arrow_schema(spark, name).names)
    pq.write_table(table.cast(_arrow_schema(spark, name)), os.path.join(path, f"part-{part:03d}.parquet"))


def _arrivals(frame, seed):
    """Two shuffled arrivals; the second repeats a slice of the first."""
    shuffled = frame.sample(frac=1.0, random_state=seed)
    half = len(shuffled) // 2
    first, second = shuffled.iloc[:half], shuffled.iloc[half:]
    return first, pd.concat([second, first.iloc[: max(1, half // 10)]])


def _source(spark, stream_table, fixed_tables, seed=7):
    src = tempfile.mkdtemp(prefix="stream-src-")
    for name in fixed_tables:
        frame = pd.read_parquet(os.path.join(data_dir("odd"), f"{name}.parquet"))
        _write_part(spark, src, name, frame, 0)
    frame = pd.read_parquet(os.path.join(data_dir("odd"), f"{stream_table}.parquet"))
    return src, _arrivals(frame, seed)


CASES = [
    ("delivery_attempts_stream_latest", "fct_delivery_run_sheet", [], "latest_attempt"),
    ("daily_delivery_outcomes_stream", "fct_delivery_run_sheet", [], "daily_delivery_outcomes"),
    ("linehaul_cost_stream", "fct_linehaul_manifest", ["fct_linehaul_trips"], "shipment_linehaul_cost"),
    ("sla_status_stream", "fct_delivery_run_sheet", ["fct_shipment"], "shipment_sla"),
]


@pytest.mark.parametrize("stream,table,fixed,batch", CASES, ids=[c[0] for c in CASES])
def test_stream_resumes_and_matches_batch(spark, stream, table, fixed, batch):
    src, (first, second) = _source(spark, table, fixed)
    _write_part(spark, src, table, first, 1)
    getattr(jobs, stream)(spark, src)
    _write_part(spark, src, table, second, 2)
    got = getattr(jobs, stream)(spark, src)
    want = getattr(jobs, batch)(spark, src).select(*got.columns)
    assert _rows(got) == _rows(want)
    # A rerun with nothing new changes nothing.
    assert _rows(getattr(jobs, stream)(spark, src)) == _rows(want)


def _attempts(first_id, days, each):
    """Made-up attempts: ``each`` a day, their ids counted from ``first_id``, without the columns that outcomes ignore."""
    ids = range(first_id, first_id + len(days) * each)
    frame = pd.DataFrame({name: [None] * len(ids) for name in SCHEMAS["fct_delivery_run_sheet"].names})
    return frame.assign(
        detail_id=ids,
        shipment_no=[f"D{i % 7}" for i in ids],
        delivered=[i % 2 for i in ids],
        undly_reason_id=[13 if i % 4 == 0 else None for i in ids],
        delivery_date=[pd.Timestamp(day) if day else None for day in days for _ in range(each)],
    )


def test_customer_outstanding_counts_each_bill_once(spark):
    src, (first, second) = _source(spark, "fct_billing", [])
    _write_part(spark, src, "fct_billing", first, 1)
    jobs.customer_outstanding_stream(spark, src)
    _write_part(spark, src, "fct_billing", second, 2)
    got = {r.customer_id: tuple(r)[1:] for r in jobs.customer_outstanding_stream(spark, src).collect()}
    bills = jobs.billing_intake(spark, src).collect()
    want = {}
    for b in bills:
        n, o, billed, out = want.get(b.customer_id, (0, 0, 0, 0))
        bal = b.balance_collectable
        want[b.customer_id] = (
            n + 1,
            o + (1 if bal is not None and bal > 0 else 0),
            billed + (b.grand_total or 0),
            out + (bal or 0),
        )
    assert got == want


def test_alerts_are_corrected_by_late_rows(spark):
    """The alerts after two arrivals and a restart equal those of one statement over everything that arrived."""
    src, (first, second) = _source(spark, "fct_delivery_run_sheet", ["fct_shipment"])
    _write_part(spark, src, "fct_delivery_run_sheet", first, 1)
    early = _rows(jobs.deadline_alert_stream(spark, src))
    _write_part(spark, src, "fct_delivery_run_sheet", second, 2)
    found = jobs.deadline_alert_stream(spark, src)
    assert_same(found, duck("odd"), history_sql.DEADLINE_ALERTS)
    assert early != _rows(found)
    assert _rows(jobs.deadline_alert_stream(spark, src)) == _rows(found)


@pytest.mark.parametrize("stream,table,fixed", [c[:3] for c in CASES] + [("customer_outstanding_stream", "fct_billing", [])])
def test_an_empty_source_gives_an_empty_table(spark, stream, table, fixed):
    src, (first, second) = _source(spark, table, fixed)
    _write_part(spark, src, table, first.iloc[:0], 1)
    found = getattr(jobs, stream)(spark, src)
    assert found.count() == (jobs.shipment_sla(spark, src).count() if stream == "sla_status_stream" else 0)
    _write_part(spark, src, table, second, 2)
    assert getattr(jobs, stream)(spark, src).count() > 0
