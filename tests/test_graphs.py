"""Graph jobs against plain-Python graph searches over the same rows."""

import os
from collections import defaultdict, deque

import pandas as pd
import pytest

from pyspark.sql import functions as F

from freight_data import data_dir
from haulage.operators.graphs import component_labels
from haulage.plans import jobs


def _components(groups):
    """Union-find over members of each group; returns member -> (least member, size)."""
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in groups:
        members = list(members)
        for m in members:
            find(m)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    roots = {x: find(x) for x in parent}
    least, size = {}, defaultdict(int)
    for x, r in roots.items():
        size[r] += 1
        least[r] = min(least.get(r, x), x)
    return {x: (least[r], size[r]) for x, r in roots.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shipment_trip_components(spark, folder):
    m = pd.read_parquet(os.path.join(data_dir(folder), "fct_linehaul_manifest.parquet"))
    m = m.dropna(subset=["fyear", "trip_id", "shipment_no"])
    want = _components(g.shipment_no.unique() for _, g in m.groupby(["fyear", "trip_id"]))
    got = {r.shipment_no: (r.component, r.component_size) for r in jobs.shipment_trip_components(spark, data_dir(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bill_reconciliation_groups(spark, folder):
    d = pd.read_parquet(os.path.join(data_dir(folder), "fct_billing_details.parquet"))
    d["bill"] = list(zip(d.fyear, d.bill_id))
    want = _components(g.bill.unique() for _, g in d.groupby("shipment_no"))
    dockets = d.groupby(d.bill.map(lambda b: want[b][0])).shipment_no.nunique()
    found = jobs.bill_reconciliation_groups(spark, data_dir(folder)).collect()
    got = {(r.fyear, r.bill_id): (r.group_fyear, r.group_bill_id, r.group_bills, r.group_dockets) for r in found}
    assert len(found) == len(got)
    assert got == {bill: (*least, size, dockets[least]) for bill, (least, size) in want.items()}


def test_components_of_a_crowded_node_a_chain_and_loops(spark):
    """A node with most links, a long chain, links of a node with itself, and no links at all."""
    hub = [(5_000, n) for n in range(4_000, 7_000)]
    chain = [(n + 1, n) for n in range(300)]
    links = hub + chain + [(9_000, 9_000)]
    edges = spark.createDataFrame(links, "a long, b long")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node"))
    got = {r.node: r.label for r in component_labels(nodes, edges).collect()}
    assert got == {n: least for n, (least, _) in _components(links).items()}
    loops = component_labels(nodes, edges.where("a = b")).collect()
    assert all(r.node == r.label for r in loops) and len(loops) == len(got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_branch_hop_distance(spark, folder):
    t = pd.read_parquet(os.path.join(data_dir(folder), "fct_linehaul_trips.parquet"))
    t = t.dropna(subset=["origin_branch_id", "dest_branch_id"])
    t = t[t.origin_branch_id != t.dest_branch_id]
    out = defaultdict(set)
    for a, b in zip(t.origin_branch_id, t.dest_branch_id):
        out[int(a)].add(int(b))
    want = {}
    for start in list(out):
        seen, queue = {start: 0}, deque([start])
        while queue:
            x = queue.popleft()
            for y in out.get(x, ()):
                if y not in seen:
                    seen[y] = seen[x] + 1
                    queue.append(y)
        want.update({(start, y): d for y, d in seen.items() if y != start})
    got = {(r.from_branch_id, r.to_branch_id): r.hops for r in jobs.branch_hop_distance(spark, data_dir(folder)).collect()}
    assert got == want
