"""Cheap estimates and samples over lanes and pincodes.

Sketch aggregates (HyperLogLog++ for distinct counts, Greenwald-Khanna
summaries for quantiles) keep a fixed-size state per group, so a lane that
holds a third of all bookings costs no more memory than a small one and the
merge across tasks is a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulage.config import DEFAULT_RULES
from haulage.functions import broadcast_if_bounded, calendar_days, is_active, pincode_key, zero_if_null
from haulage.operators.allocation import shipment_linehaul_cost
from haulage.operators.revenue import with_revenue
from haulage.operators.shipments import lane_shipments

# Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_per_lane(tables, rules=DEFAULT_RULES) -> DataFrame:
    """Exact bookings and estimated distinct customers per lane."""
    return lane_shipments(tables, rules).groupBy("lane_name").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.approx_count_distinct("bill_to_id", DISTINCT_RSD).cast("double").alias("customers_estimate"),
    )


def approx_transit_percentiles_by_lane(tables, rules=DEFAULT_RULES) -> DataFrame:
    """Median and 90th percentile of transit days per lane, from a quantile sketch."""
    s = lane_shipments(tables, rules).where(F.col("delivery_date").isNotNull())
    days = calendar_days("delivery_date", "shipment_date")
    q = F.percentile_approx(days, [0.5, 0.9], QUANTILE_ACCURACY)
    return s.groupBy("lane_name").agg(F.count(F.lit(1)).alias("shipments"), q.alias("_q")).select(
        "lane_name",
        "shipments",
        F.col("_q")[0].cast("int").alias("p50_days"),
        F.col("_q")[1].cast("int").alias("p90_days"),
    )


def top_destination_pincodes(shipments: DataFrame, k: int = 20, rules=DEFAULT_RULES) -> DataFrame:
    """The k destination pincodes with most active bookings.

    Counts per pincode are a partial aggregate, and the number of pincodes is
    bounded by the postal system, so the counts are exact at any scale; the
    final top-k is a per-task limit followed by a merge of k rows per task.
    """
    counts = (
        shipments.where(is_active(rules) & F.col("dl_pincode").isNotNull())
        .groupBy(pincode_key("dl_pincode").alias("pincode"))
        .agg(F.count(F.lit(1)).cast("double").alias("shipments_estimate"))
    )
    return counts.orderBy(F.col("shipments_estimate").desc(), F.col("pincode").asc()).limit(k)


def audit_sample_by_lane(tables, seed: int = 42, k: int = 5, rules=DEFAULT_RULES) -> DataFrame:
    """min(k, n) bookings per lane, uniformly at random and reproducible from ``seed``.

    Each booking gets a pseudo-random key from a hash of the seed and its id;
    the k smallest keys per lane win. The rank filter is planned as a window
    group limit, so each task forwards at most k rows per lane to the shuffle.
    """
    s = lane_shipments(tables, rules).withColumn("_draw", F.xxhash64(F.lit(seed), F.col("id")))
    w = Window.partitionBy("lane_name").orderBy("_draw", "id")
    picked = s.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank", "_draw")
    picked = with_revenue(picked, ("revenue_excl_gst",))
    cost = shipment_linehaul_cost(tables.fct_linehaul_manifest, tables.fct_linehaul_trips).select(
        "shipment_no", "allocated_linehaul_cost"
    )
    keys = broadcast_if_bounded(picked.select("shipment_no").distinct())
    cost = cost.join(keys, "shipment_no", "left_semi")
    return picked.join(cost, "shipment_no", "left").select(
        F.col("id").alias("shipment_id"),
        "lane_name",
        "shipment_no",
        "revenue_excl_gst",
        zero_if_null("allocated_linehaul_cost").cast("decimal(18,2)").alias("allocated_linehaul_cost"),
    )
