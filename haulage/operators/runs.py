"""Pickup and delivery run costs split over the dockets each run served.

A run is one vehicle's collection or delivery round. Its cost is split
with the linehaul rule: by weight when the run carried weight, else
equally per docket, at 6 places, summed per docket and rounded once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.config import DEFAULT_RULES, Rules
from haulage.functions import month_start, zero_if_null
from haulage.operators.allocation import allocate_run_cost, cost_shares, shipment_linehaul_cost
from haulage.operators.revenue import MONEY, with_revenue
from haulage.operators.shipments import active_shipments

RUN_KEYS = ["run_id"]


def run_type() -> F.Column:
    """A run's type whatever its case and padding: PICKUP or DELIVERY."""
    return F.upper(F.trim("run_type"))


def _runs_of(runs: DataFrame, kind: str) -> DataFrame:
    return runs.where(run_type() == kind).select("run_id", F.col("run_cost").alias("hire_amount"))


def allocate_pickup_cost(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Per docket: pickup runs, weight collected and allocated pickup cost.

    Repeated lines count once; lines of a run without a header have no cost
    and no known type, so they are left out.
    """
    costs = _runs_of(runs, "PICKUP")
    stops = lines.distinct().join(costs.select("run_id"), "run_id", "left_semi")
    return allocate_run_cost(stops, costs, RUN_KEYS, "weight_kg").withColumnRenamed(
        "allocated_cost", "allocated_pickup_cost"
    )


def allocate_delivery_cost(runs: DataFrame, lines: DataFrame, run_sheet: DataFrame) -> DataFrame:
    """Per docket: delivery runs that delivered it, its weight on them and allocated delivery cost.

    Only delivered dockets share a run's cost; a run that delivered nothing
    is charged to nobody.
    """
    costs = _runs_of(runs, "DELIVERY")
    delivered = run_sheet.where(F.col("delivered") == 1).select("detail_id")
    stops = lines.distinct().join(costs.select("run_id"), "run_id", "left_semi").join(delivered, "detail_id", "left_semi")
    return allocate_run_cost(stops, costs, RUN_KEYS, "weight_kg").withColumnRenamed(
        "allocated_cost", "allocated_delivery_cost"
    )


def run_shares(runs: DataFrame, lines: DataFrame, *extra: F.Column) -> DataFrame:
    """Every docket's share of every run it rode on, delivered or not.

    Here a repeated line weighs again. One row per run and docket with
    ``run_type``, ``started_on``, ``share`` (6 places) and the ``extra``
    aggregates over the docket's lines on the run. Lines of unknown runs
    have no cost and are left out.
    """
    groups = lines.where(F.col("shipment_no").isNotNull()).groupBy("run_id", "shipment_no")
    groups = groups.agg(F.sum(zero_if_null("weight_kg")).cast("decimal(18,3)").alias("weight_kg"), *extra)
    hire = runs.select(
        "run_id",
        run_type().alias("run_type"),
        "started_on",
        zero_if_null("run_cost").cast("decimal(20,2)").alias("hire_total"),
        F.lit(1).alias("header_rows"),
    )
    return cost_shares(groups, "weight_kg", hire, RUN_KEYS).where(F.col("header_rows") == 1)


def door_to_door_cost(tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per active booking: pickup, linehaul and delivery cost, and what its revenue leaves over.

    Costs belong to dockets, so a docket booked twice shows them on both rows.
    """
    def cost_of(kind: str) -> F.Column:
        return F.round(F.sum(F.when(F.col("run_type") == kind, F.col("share"))), 2)

    local = run_shares(tables.fct_local_runs, tables.fct_local_run_lines).groupBy("shipment_no")
    local = local.agg(cost_of("PICKUP").alias("pickup_cost"), cost_of("DELIVERY").alias("delivery_cost"))
    linehaul = shipment_linehaul_cost(tables.fct_linehaul_manifest, tables.fct_linehaul_trips)
    booked = with_revenue(active_shipments(tables.fct_shipment, rules), ("revenue_excl_gst",))
    parts = ("pickup_cost", "linehaul_cost", "delivery_cost")
    return (
        booked.select(F.col("id").alias("shipment_id"), "shipment_no", "revenue_excl_gst")
        .join(local, "shipment_no", "left")
        .join(linehaul.select("shipment_no", F.col("allocated_linehaul_cost").alias("linehaul_cost")), "shipment_no", "left")
        .withColumns({part: zero_if_null(part).cast(MONEY) for part in parts})
        .withColumn("total_cost", (F.col(parts[0]) + F.col(parts[1]) + F.col(parts[2])).cast(MONEY))
        .withColumn("margin", (F.col("revenue_excl_gst") - F.col("total_cost")).cast(MONEY))
        .select("shipment_id", "shipment_no", *parts, "total_cost", "revenue_excl_gst", "margin")
    )


def failed_delivery_cost(tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per customer and month: delivery run cost, and how much of it went into failed and excused attempts.

    A docket's share of a run failed when none of its attempts on the run
    delivered; it is excused when one of them failed for an excused reason.
    A docket booked twice is charged to the booking with the least id.
    """
    outcome = tables.fct_delivery_run_sheet.groupBy("detail_id").agg(
        F.max(F.col("delivered") == 1).alias("was_delivered"),
        F.max(F.col("undly_reason_id").isin(*rules.excused_reasons)).alias("was_excused"),
    )
    runs = tables.fct_local_runs.where(run_type() == "DELIVERY")
    # Pickup lines carry no attempt: they leave before the join, where they would all meet in one task.
    lines = tables.fct_local_run_lines.join(runs.select("run_id"), "run_id", "left_semi").join(outcome, "detail_id", "left")
    no = F.lit(False)
    shares = run_shares(
        runs,
        lines,
        (~F.coalesce(F.max("was_delivered"), no)).alias("failed"),
        F.coalesce(F.max("was_excused"), no).alias("excused"),
    )
    customer = tables.fct_shipment.groupBy("shipment_no").agg(F.min_by("bill_to_id", "id").alias("customer_id"))
    excused = F.col("failed") & F.col("excused")

    def cost(of: F.Column) -> F.Column:
        return F.round(F.sum(F.when(of, F.col("share")).otherwise(0)), 2).cast(MONEY)

    return (
        shares.join(customer, "shipment_no", "left")
        .groupBy("customer_id", month_start("started_on").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("docket_runs"),
            F.count_if("failed").alias("failed_runs"),
            cost(F.lit(True)).alias("delivery_cost"),
            cost(F.col("failed")).alias("failed_cost"),
            cost(excused).alias("excused_cost"),
        )
    )
