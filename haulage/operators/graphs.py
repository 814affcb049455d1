"""Graph questions over dockets, bills and branches, as iterated DataFrame joins.

Connected components use the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
every round is a grouped ``min`` plus a join, the edge set shrinks toward
one star per component, and the number of rounds grows with the log of the
component size rather than its diameter. Links inside a group (dockets on
one trip, bills of one docket) are given as a star to the group's least
member, never as all pairs. The links of a star's centre are not gathered
in one task.

Each round's edges are checkpointed to the shared folder, which cuts the
plan lineage and lets a lost executor's work be re-read instead of redone.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from haulage.functions.joins import SHARES
from haulage.plans.workspace import cut_lineage


def star_edges(memberships: DataFrame, group_cols: list[str], node: str) -> DataFrame:
    """Link every member of a group to the group's least member: edges (a, b)."""
    m = memberships.select(*group_cols, F.col(node).alias("a")).where(F.col("a").isNotNull()).distinct()
    least = m.groupBy(*group_cols).agg(F.min("a").alias("b"))
    return m.join(least, group_cols, "inner").where(F.col("a") != F.col("b")).select("a", "b").distinct()


def _with_least(edges: DataFrame, node: str, least: DataFrame, total: int) -> DataFrame:
    """``edges`` with the column ``m`` that ``least`` has for their end ``node``.

    ``least`` also has the number of ``links`` of each node. The links of a
    crowded node get their ``m`` by broadcast and are dealt out by their
    other end, so one join serves all links and no task gets most of them.
    """
    crowded = least.where(F.col("links") > max(total // SHARES, 1)).select(node, F.col("m").alias("known"))
    dealt = edges.join(F.broadcast(crowded), node, "left").withColumn(
        "slice", F.when(F.col("known").isNotNull(), F.xxhash64("a", "b")).otherwise(0)
    )
    rest = least.select(node, "m", F.lit(0).cast("bigint").alias("slice"))
    return dealt.join(rest, [node, "slice"], "left").select("a", "b", F.coalesce("known", "m").alias("m"))


def _large_star(edges: DataFrame, total: int) -> DataFrame:
    """Link the greater neighbours of every node with the least of the node and its neighbours."""
    ends = F.array(
        F.struct(F.col("a").alias("b"), F.col("b").alias("v"), F.lit(0).alias("greater")),
        F.struct(F.col("b"), F.col("b").alias("v"), F.lit(1).alias("greater")),
    )
    least = edges.select(F.inline(ends)).groupBy("b").agg(F.min("v").alias("m"), F.sum("greater").alias("links"))
    return _with_least(edges, "b", least, total).select("a", F.col("m").alias("b"))


def _small_star(edges: DataFrame, total: int) -> DataFrame:
    """Link every node and its smaller neighbours with the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("links"))
    spokes = F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))
    return _with_least(edges, "a", least, total).select(F.inline(spokes)).where(F.col("a") != F.col("b")).distinct()


def _kept(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """Stored edges, with their number and a sum of their hashes: equal figures mean equal edges."""
    seen = Observation()
    digest = F.xxhash64("a", "b").cast("decimal(20,0)")
    kept = cut_lineage(edges.observe(seen, F.count(F.lit(1)).alias("edges"), F.sum(digest).alias("digest")))
    return kept, (seen.get["edges"], seen.get["digest"])


def component_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label): label is the least node of the node's component.

    ``nodes`` has one column ``node``; ``edges`` has columns ``a`` and ``b``
    of the same (orderable) type. Nodes without edges label themselves.
    """
    oriented = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    e, now = _kept(oriented.where(F.col("a") != F.col("b")).distinct())
    before = None
    while now != before:
        before = now
        e, now = _kept(_small_star(_large_star(e, now[0]), now[0]))
    # Converged edges are stars (member, root) with root the least member.
    roots = e.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return nodes.select("node").distinct().join(roots, "node", "left").select(
        "node", F.coalesce("label", "node").alias("label")
    )


def shipment_trip_components(manifest: DataFrame) -> DataFrame:
    """Dockets linked through shared trips, with the component's least docket and size."""
    lines = manifest.where(
        F.col("fyear").isNotNull() & F.col("trip_id").isNotNull() & F.col("shipment_no").isNotNull()
    )
    nodes = lines.select(F.col("shipment_no").alias("node")).distinct()
    labels = component_labels(nodes, star_edges(lines, ["fyear", "trip_id"], "shipment_no"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label", "inner").select(
        F.col("node").alias("shipment_no"), F.col("label").alias("component"), "component_size"
    )


def bill_reconciliation_groups(details: DataFrame) -> DataFrame:
    """Bills linked through shared dockets, with the group's least bill and sizes."""
    bill = F.struct(F.col("fyear").alias("fyear"), F.col("bill_id").alias("bill_id"))
    lines = details.select(bill.alias("bill"), "shipment_no")
    nodes = lines.select(F.col("bill").alias("node")).distinct()
    labels = component_labels(nodes, star_edges(lines, ["shipment_no"], "bill"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_bills"))
    dockets = (
        lines.join(labels.withColumnRenamed("node", "bill"), "bill", "inner")
        .groupBy("label")
        .agg(F.count_distinct("shipment_no").alias("group_dockets"))
    )
    return (
        labels.join(sizes, "label", "inner")
        .join(dockets, "label", "left")
        .select(
            F.col("node.fyear").alias("fyear"),
            F.col("node.bill_id").alias("bill_id"),
            F.col("label.fyear").alias("group_fyear"),
            F.col("label.bill_id").alias("group_bill_id"),
            "group_bills",
            F.coalesce("group_dockets", F.lit(0)).cast("bigint").alias("group_dockets"),
        )
    )


def branch_hop_distance(trips: DataFrame) -> DataFrame:
    """Fewest trips from each branch to each reachable other branch (breadth-first).

    Each round extends the newest frontier by one edge and keeps only pairs
    not reached before, so every pair is produced at its least hop count.
    Pairs are bounded by the square of the branch count.
    """
    edges = cut_lineage(
        trips.where(
            F.col("origin_branch_id").isNotNull()
            & F.col("dest_branch_id").isNotNull()
            & (F.col("origin_branch_id") != F.col("dest_branch_id"))
        )
        .select(F.col("origin_branch_id").alias("mid"), F.col("dest_branch_id").alias("to_branch_id"))
        .distinct()
    )
    known = edges.select(
        F.col("mid").alias("from_branch_id"), "to_branch_id", F.lit(1).alias("hops")
    )
    known = cut_lineage(known)
    frontier = known
    for k in count(2):
        step = (
            frontier.select("from_branch_id", F.col("to_branch_id").alias("mid"))
            .join(edges, "mid", "inner")
            .where(F.col("from_branch_id") != F.col("to_branch_id"))
            .select("from_branch_id", "to_branch_id")
            .distinct()
            .join(known, ["from_branch_id", "to_branch_id"], "left_anti")
            .withColumn("hops", F.lit(k))
        )
        step = cut_lineage(step)
        if step.isEmpty():
            break
        known = cut_lineage(known.unionByName(step))
        frontier = step
    return known.select("from_branch_id", "to_branch_id", F.col("hops").cast("int").alias("hops"))
