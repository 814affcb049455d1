"""Pickup and delivery cost allocation against a plain-Python split of the same runs."""

import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest
from freight_data import data_dir

from haulage.plans import jobs

SIX = Decimal("0.000001")
CENT = Decimal("0.01")


def _split(stops, hire):
    """stops: list of (run_key, docket, weight or None); hire: run_key -> Decimal."""
    groups = defaultdict(Decimal)
    for key, docket, w in stops:
        groups[(key, docket)] += Decimal(0) if w is None else Decimal(w)
    totals, counts = defaultdict(Decimal), defaultdict(int)
    for (key, docket), w in groups.items():
        totals[key] += w
        counts[key] += 1
    cost, n = defaultdict(Decimal), defaultdict(int)
    for (key, docket), w in groups.items():
        n[docket] += 1
        if any(part is None for part in key) or key not in hire:
            continue
        h = hire[key]
        if totals[key] > 0:
            share = (h * w / totals[key]).quantize(SIX, ROUND_HALF_UP)
        else:
            share = (h / counts[key]).quantize(SIX, ROUND_HALF_UP)
        cost[docket] += share
    return {d: (n[d], cost[d].quantize(CENT, ROUND_HALF_UP)) for d in n}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run_type", ["PICKUP", "DELIVERY"])
def test_run_costs_are_split_over_their_dockets(spark, folder, run_type):
    tables = {
        name: pd.read_parquet(os.path.join(data_dir(folder), f"{name}.parquet"))
        for name in ("fct_local_runs", "fct_local_run_lines", "fct_delivery_run_sheet")
    }
    runs, lines, sheet = tables.values()
    runs = runs[runs.run_type == run_type]
    lines = lines.drop_duplicates()
    lines = lines[lines.run_id.isin(runs.run_id)]
    if run_type == "DELIVERY":
        lines = lines[lines.detail_id.isin(sheet[sheet.delivered == 1].detail_id)]
    hire = {(r.run_id,): Decimal(0) if pd.isna(r.run_cost) else r.run_cost for r in runs.itertuples()}
    want = _split([((r.run_id,), r.shipment_no, None if pd.isna(r.weight_kg) else r.weight_kg) for r in lines.itertuples()], hire)
    name = f"allocate_{run_type.lower()}_cost"
    got = {r.shipment_no: (r.runs, r[f"allocated_{run_type.lower()}_cost"] or Decimal(0)) for r in getattr(jobs, name)(spark, data_dir(folder)).collect()}
    assert want and got == want
