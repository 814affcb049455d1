"""Commercial summaries: lanes, customers, months and fiscal years.

All of them start from active bookings with revenue (and, where needed,
lane and allocated linehaul cost) and end in a grouped aggregate, so the
shuffle carries partial aggregates only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulage.config import DEFAULT_RULES
from haulage.functions import broadcast_if_bounded, fiscal_year, month_start, zero_if_null
from haulage.functions.stats import exact_percentiles
from haulage.operators.allocation import shipment_linehaul_cost
from haulage.operators.dimensions import Lookups
from haulage.operators.revenue import with_revenue
from haulage.operators.shipments import active_shipments, lane_shipments
from haulage.plans.workspace import cut_lineage

MONEY = "decimal(18,2)"


def _with_cost(s: DataFrame, tables) -> DataFrame:
    cost = shipment_linehaul_cost(tables.fct_linehaul_manifest, tables.fct_linehaul_trips)
    return s.join(cost.select("shipment_no", "allocated_linehaul_cost"), "shipment_no", "left").withColumn(
        "allocated_linehaul_cost", zero_if_null("allocated_linehaul_cost").cast(MONEY)
    )


def _ratio(num, den) -> F.Column:
    """num / den as a double, NULL when den is not positive."""
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def customer_profitability_monthly(tables, rules=DEFAULT_RULES) -> DataFrame:
    """Revenue before tax, allocated linehaul cost and margin per customer and month."""
    lookups = Lookups(tables)
    s = with_revenue(active_shipments(tables.fct_shipment, rules), ("revenue_excl_gst",))
    s = _with_cost(s, tables).withColumn("month", month_start("shipment_date"))
    agg = s.groupBy(F.col("bill_to_id").alias("customer_id"), "month").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("revenue_excl_gst").cast(MONEY).alias("revenue_excl_gst"),
        F.sum("allocated_linehaul_cost").cast(MONEY).alias("allocated_linehaul_cost"),
    )
    names = lookups.customers.select("customer_id", "customer_name")
    return agg.join(names, "customer_id", "left").select(
        "customer_id",
        "customer_name",
        "month",
        "shipments",
        "revenue_excl_gst",
        "allocated_linehaul_cost",
        (F.col("revenue_excl_gst") - F.col("allocated_linehaul_cost")).cast(MONEY).alias("margin"),
    )


def lane_profitability(tables, rules=DEFAULT_RULES) -> DataFrame:
    """Charged weight, revenue, linehaul cost and margin per lane and fiscal year."""
    s = with_revenue(lane_shipments(tables, rules), ("revenue_excl_gst",))
    s = _with_cost(s, tables)
    agg = s.groupBy("lane_name", fiscal_year("shipment_date").alias("fiscal_year")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum(zero_if_null("charged_weight_round_off")).cast("decimal(18,3)").alias("charged_weight_kg"),
        F.sum("revenue_excl_gst").cast(MONEY).alias("revenue_excl_gst"),
        F.sum("allocated_linehaul_cost").cast(MONEY).alias("allocated_linehaul_cost"),
    )
    margin = (F.col("revenue_excl_gst") - F.col("allocated_linehaul_cost")).cast(MONEY)
    return agg.withColumn("margin", margin).withColumn(
        "margin_per_kg", _ratio(F.col("margin"), F.col("charged_weight_kg"))
    )


def lane_scorecard(report: DataFrame) -> DataFrame:
    """Dashboard table per lane and booking month, from the shipment report."""
    status = F.col("sla_status")
    return (
        report.groupBy("lane_name", month_start("shipment_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.sum(zero_if_null("charged_weight_kg")).cast("decimal(18,3)").alias("charged_weight_kg"),
            F.sum(zero_if_null("revenue_excl_gst")).cast(MONEY).alias("revenue_excl_gst"),
            F.sum(zero_if_null("allocated_linehaul_cost")).cast(MONEY).alias("allocated_linehaul_cost"),
            F.count_if(status == "On-Time").alias("on_time"),
            F.count_if(status == "SLA Breach").alias("sla_breach"),
            F.count_if(status == "In-Transit").alias("in_transit"),
        )
    )


def revenue_ytd_by_fiscal_year(tables, rules=DEFAULT_RULES) -> DataFrame:
    """Monthly revenue with the running total inside each April-to-March year."""
    s = with_revenue(active_shipments(tables.fct_shipment, rules), ("revenue_excl_gst",))
    monthly = s.groupBy(month_start("shipment_date").alias("month")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("revenue_excl_gst").cast(MONEY).alias("revenue_excl_gst"),
    )
    # One row per month: the window below runs over a handful of rows per year.
    fy = Window.partitionBy("fiscal_year").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.withColumn("fiscal_year", fiscal_year("month")).select(
        "fiscal_year",
        "month",
        "shipments",
        "revenue_excl_gst",
        F.sum("revenue_excl_gst").over(fy).cast(MONEY).alias("ytd_revenue_excl_gst"),
    )


def top_customers_monthly(tables, k: int = 10, rules=DEFAULT_RULES) -> DataFrame:
    """The k customers with most revenue before tax per month, and their share.

    The rank filter is planned as a window group limit, so each task keeps
    only its local top k per month before the shuffle.
    """
    s = with_revenue(active_shipments(tables.fct_shipment, rules), ("revenue_excl_gst",)).withColumn(
        "month", month_start("shipment_date")
    )
    per_customer = (
        s.where(F.col("bill_to_id").isNotNull())
        .groupBy("month", F.col("bill_to_id").alias("customer_id"))
        .agg(
            F.sum("revenue_excl_gst").cast(MONEY).alias("revenue_excl_gst"),
            F.count(F.lit(1)).alias("shipments"),
        )
    )
    month_total = s.groupBy("month").agg(F.sum("revenue_excl_gst").alias("_month_rev"))
    w = Window.partitionBy("month").orderBy(F.col("revenue_excl_gst").desc(), F.col("customer_id").asc())
    top = per_customer.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return top.join(month_total, "month", "left").select(
        "month",
        "rank",
        "customer_id",
        "revenue_excl_gst",
        "shipments",
        F.when(F.col("_month_rev") != 0, F.col("revenue_excl_gst").cast("double") / F.col("_month_rev").cast("double"))
        .alias("share_of_month"),
    )


def gst_reconciliation(shipments: DataFrame) -> DataFrame:
    """Bookings whose reported tax differs from the sum of their tax components."""
    reported = (F.col("shipment_total") - F.col("sub_total")).cast(MONEY)
    component = (zero_if_null("cgst") + zero_if_null("sgst") + zero_if_null("igst")).cast(MONEY)
    return (
        shipments.where(F.col("shipment_total").isNotNull() & F.col("sub_total").isNotNull())
        .select(
            "id",
            "shipment_no",
            "sub_total",
            "shipment_total",
            reported.alias("reported_gst"),
            component.alias("component_gst"),
        )
        .withColumn("difference", (F.col("reported_gst") - F.col("component_gst")).cast(MONEY))
        .where(F.col("difference") != 0)
    )


def oda_surcharge_summary(tables, rules=DEFAULT_RULES) -> DataFrame:
    """Out-of-delivery-area surcharges per origin and destination area class."""
    s = lane_shipments(tables, rules)
    return s.groupBy("org_oda_type", "dest_oda_type").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.col("pickup_oda") > 0).alias("with_pickup_oda"),
        F.count_if(F.col("destination_oda") > 0).alias("with_dest_oda"),
        F.sum(zero_if_null("pickup_oda")).cast(MONEY).alias("pickup_oda_total"),
        F.sum(zero_if_null("destination_oda")).cast(MONEY).alias("dest_oda_total"),
    )


def freight_rate_outliers(tables, threshold: float = 3.5, rules=DEFAULT_RULES) -> DataFrame:
    """Bookings whose yield per kg is far from the lane's median, by robust z-score.

    Lane median and median absolute deviation are exact (distributed) order
    statistics. Each is worked out once and kept: one row per lane.
    """
    s = (
        lane_shipments(tables, rules)
        .where(F.col("sub_total").isNotNull() & (F.col("charged_weight_round_off") > 0))
        .withColumn(
            "yield_per_kg",
            F.col("sub_total").cast("double") / F.col("charged_weight_round_off").cast("double"),
        )
    )
    med = exact_percentiles(s, ["lane_name"], "yield_per_kg", {"lane_median": 0.5}).drop("n")
    s = s.join(broadcast_if_bounded(cut_lineage(med)), "lane_name", "left").withColumn(
        "_dev", F.abs(F.col("yield_per_kg") - F.col("lane_median"))
    )
    mad = exact_percentiles(s, ["lane_name"], "_dev", {"lane_mad": 0.5}).drop("n")
    s = s.join(broadcast_if_bounded(cut_lineage(mad)), "lane_name", "left")
    z = (F.col("yield_per_kg") - F.col("lane_median")) / (F.lit(1.4826) * F.col("lane_mad"))
    return (
        s.where(F.col("lane_mad") > 0)
        .withColumn("robust_z", z)
        .where(F.abs(F.col("robust_z")) > threshold)
        .select(
            F.col("id").alias("shipment_id"),
            "shipment_no",
            "lane_name",
            "yield_per_kg",
            "lane_median",
            "lane_mad",
            "robust_z",
        )
    )


def lane_yield_percentiles(tables, rules=DEFAULT_RULES) -> DataFrame:
    """Exact p10, p50 and p90 of revenue per tonne per lane."""
    s = with_revenue(lane_shipments(tables, rules), ("revenue_per_mt",)).where(
        F.col("revenue_per_mt").isNotNull()
    )
    p = exact_percentiles(s, ["lane_name"], "revenue_per_mt", {"p10": 0.1, "p50": 0.5, "p90": 0.9})
    return p.select("lane_name", F.col("n").alias("shipments"), "p10", "p50", "p90")


def delivered_transit(tables, rules=DEFAULT_RULES) -> DataFrame:
    """Delivered active bookings with lane and transit days."""
    from haulage.functions import calendar_days

    return (
        lane_shipments(tables, rules)
        .where(F.col("delivery_date").isNotNull())
        .withColumn("transit_days", calendar_days("delivery_date", "shipment_date").cast("int"))
    )


def transit_time_by_lane(tables, rules=DEFAULT_RULES) -> DataFrame:
    """Transit-day statistics of delivered bookings per lane and transport mode."""
    s = delivered_transit(tables, rules)
    keys = ["lane_name", "mode_id"]
    basic = s.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.avg("transit_days").alias("mean_days"),
        F.min("transit_days").alias("min_days"),
        F.max("transit_days").alias("max_days"),
    )
    pct = exact_percentiles(s, keys, "transit_days", {"median_days": 0.5, "p90_days": 0.9}).drop("n")
    return basic.join(pct, [basic.lane_name.eqNullSafe(pct.lane_name), basic.mode_id.eqNullSafe(pct.mode_id)], "left").select(
        basic.lane_name,
        basic.mode_id,
        "shipments",
        "mean_days",
        "median_days",
        "p90_days",
        "min_days",
        "max_days",
    )


def revenue_cube(tables, rules=DEFAULT_RULES) -> DataFrame:
    """Shipments, customers, weight and revenue by lane, customer and month, with every subtotal.

    ``grouped_by`` names the dimensions of a row, so that a booking without
    a customer differs from a subtotal over all customers. The cube is built
    over one row per lane, customer and month, not over the bookings.
    """
    dimensions = ["lane_name", "customer_id", "month"]
    booked = with_revenue(lane_shipments(tables, rules), ("revenue_excl_gst",))
    cells = booked.groupBy("lane_name", F.col("bill_to_id").alias("customer_id"), month_start("shipment_date").alias("month")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum(zero_if_null("charged_weight_round_off")).alias("weight"),
        F.sum("revenue_excl_gst").alias("revenue"),
    )
    named = F.concat_ws("+", *(F.when(F.grouping(d) == 0, F.lit(d)) for d in dimensions))
    return (
        cells.withColumn("customer", F.col("customer_id"))
        .cube(*dimensions)
        .agg(
            named.alias("grouped_by"),
            F.sum("shipments").alias("shipments"),
            F.count_distinct("customer").alias("customers"),
            F.sum("weight").cast("decimal(18,3)").alias("charged_weight_kg"),
            F.sum("revenue").cast(MONEY).alias("revenue_excl_gst"),
        )
        .select(
            F.when(F.col("grouped_by") == "", "total").otherwise(F.col("grouped_by")).alias("grouped_by"),
            *dimensions, "shipments", "customers", "charged_weight_kg", "revenue_excl_gst",
        )
    )
