"""The shipment metrics report: one row per active booking.

Plan: one scan of the booking fact, broadcast lookups for every
dimension (sizes checked), and three left joins on shipment_no against
per-docket aggregates (latest attempt, linehaul cost, billing). Each of
those aggregates is hash-partitioned on shipment_no by its own shuffle,
so the bookings are shuffled once and the three joins share it. For a table
by booking month they are shuffled once more; places, branches and revenue
are then added last, so that neither shuffle carries them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.config import DEFAULT_RULES, Rules
from haulage.functions import month_start, zero_if_null
from haulage.operators.allocation import shipment_linehaul_cost
from haulage.operators.billing import shipment_billing, with_receivables
from haulage.operators.dimensions import Lookups
from haulage.operators.revenue import with_revenue
from haulage.operators.shipments import active_shipments, routed_shipments
from haulage.operators.sla import latest_attempt, with_sla

REPORT_COLUMNS = (
    "shipment_id",
    "shipment_no",
    "shipment_date",
    "customer_name",
    "origin_city",
    "origin_branch",
    "dest_city",
    "dest_branch",
    "lane_name",
    "pieces",
    "actual_weight_kg",
    "charged_weight_kg",
    "vehicle_no",
    "loading_capacity_kg",
    "revenue_excl_gst",
    "gst_amount",
    "revenue_incl_gst",
    "revenue_per_mt",
    "allocated_linehaul_cost",
    "edd",
    "final_edd",
    "delivery_date",
    "attempt_date",
    "sla_status",
    "actual_transit_days",
    "bill_number",
    "bill_date",
    "bill_grand_total",
    "outstanding_amount",
    "pending_bill_ageing",
)


def shipment_filter(start_date=None, end_date=None, customer_id=None) -> F.Column | None:
    """Booking-window and customer filter; None means no limit on that side."""
    from haulage.functions import as_of_literal

    cond = None

    def _and(c, x):
        return x if c is None else c & x

    if start_date is not None:
        cond = _and(cond, F.col("shipment_date") >= as_of_literal(start_date))
    if end_date is not None:
        cond = _and(cond, F.col("shipment_date") <= as_of_literal(end_date))
    if customer_id is not None:
        cond = _and(cond, F.col("bill_to_id") == F.lit(customer_id).cast("bigint"))
    return cond


def shipment_metrics(
    tables,
    as_of=None,
    start_date=None,
    end_date=None,
    customer_id=None,
    rules: Rules = DEFAULT_RULES,
    gather_months: bool = False,
) -> DataFrame:
    """The flagship per-shipment report.

    ``gather_months`` brings the rows of a booking month together, as a table
    partitioned by month needs them; lookups that are broadcast keep them so.

    The optional booking window and customer choose rows only. Linehaul
    cost is always split over the whole manifest, so a kept row's values
    equal those of the unfiltered report.
    """
    s = active_shipments(tables.fct_shipment, rules)
    cond = shipment_filter(start_date, end_date, customer_id)
    if cond is not None:
        s = s.where(cond)
    lookups = Lookups(tables)
    cust = lookups.customers.select(
        F.col("customer_id").alias("_cust"), F.col("customer_name")
    )
    veh = lookups.vehicles.select(
        F.col("id").alias("vehicle_number_id"), "vehicle_no", "loading_capacity_kg"
    )
    s = s.join(cust, s.bill_to_id == cust._cust, "left").join(veh, "vehicle_number_id", "left")

    def with_places_and_revenue(bookings: DataFrame) -> DataFrame:
        ob = lookups.branches.select(F.col("id").alias("origin_branch_id"), F.col("branch_name").alias("origin_branch"))
        db = lookups.branches.select(F.col("id").alias("dest_branch_id"), F.col("branch_name").alias("dest_branch"))
        routed = routed_shipments(tables, rules, lookups, bookings)
        routed = routed.join(ob, "origin_branch_id", "left").join(db, "dest_branch_id", "left")
        return with_revenue(routed, ("revenue_excl_gst", "gst_amount", "revenue_incl_gst", "revenue_per_mt"))

    # These columns widen a row most. If months are gathered, they come after the last shuffle; otherwise before the
    # joins, so that no task holds the lookups and the joins' buffers at once.
    if not gather_months:
        s = with_places_and_revenue(s)
    s = with_sla(s, latest_attempt(tables.fct_delivery_run_sheet), as_of, rules)
    cost = shipment_linehaul_cost(tables.fct_linehaul_manifest, tables.fct_linehaul_trips)
    s = s.join(cost.select("shipment_no", "allocated_linehaul_cost"), "shipment_no", "left")
    s = s.withColumn(
        "allocated_linehaul_cost", zero_if_null("allocated_linehaul_cost").cast("decimal(18,2)")
    )
    billing = shipment_billing(tables.fct_billing_details, tables.fct_billing)
    s = with_receivables(s, billing, as_of, rules)

    if gather_months:
        s = s.withColumn("shipment_month", month_start("shipment_date")).hint("rebalance", "shipment_month")
        s = with_places_and_revenue(s)
    return s.select(
        F.col("id").alias("shipment_id"),
        "shipment_no",
        "shipment_date",
        "customer_name",
        "origin_city",
        "origin_branch",
        "dest_city",
        "dest_branch",
        "lane_name",
        "pieces",
        F.col("actual_weight").alias("actual_weight_kg"),
        F.col("charged_weight_round_off").alias("charged_weight_kg"),
        "vehicle_no",
        "loading_capacity_kg",
        "revenue_excl_gst",
        "gst_amount",
        "revenue_incl_gst",
        "revenue_per_mt",
        "allocated_linehaul_cost",
        "edd",
        "final_edd",
        "delivery_date",
        "attempt_date",
        "sla_status",
        "actual_transit_days",
        "bill_number",
        "bill_date",
        "bill_grand_total",
        "outstanding_amount",
        "pending_bill_ageing",
    )


__all__ = ["REPORT_COLUMNS", "active_shipments", "shipment_metrics", "shipment_filter"]
