"""Jobs over a folder of freight tables.

Each job takes ``(spark, root)`` (plus optional parameters), reads the
tables it needs with their declared schemas and returns a DataFrame.
Jobs whose contract includes stored output write it under the shared
folder first and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from haulage.config import DEFAULT_AS_OF, DEFAULT_RULES
from haulage.functions import as_of_tag, month_start
from haulage.operators import (
    accounts,
    allocation,
    approximate,
    billing,
    commercial,
    delivery,
    dimensions,
    exposure,
    fleet,
    graphs,
    history,
    linehaul,
    models,
    planning,
    quality,
    receivables,
    report,
    revenue,
    runs,
    shipments,
    sla,
    truck_reuse,
)
from haulage.plans.stored_table import StoredTable, TableSet
from haulage.plans.workspace import source_location
from haulage.sources import Tables
from haulage.streaming import streams


def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# ---- dimensions ------------------------------------------------------------


def branch_per_pincode(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.branch_per_pincode(_tables(spark, root).dim_branch)


def pincode_geography(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.pincode_geography(_tables(spark, root).dim_pincode)


def customer_master(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.customer_master(_tables(spark, root).dim_customer)


# ---- child facts -----------------------------------------------------------


def latest_attempt(spark: SparkSession, root: str) -> DataFrame:
    return sla.latest_attempt(_tables(spark, root).fct_delivery_run_sheet)


def invoice_totals(spark: SparkSession, root: str) -> DataFrame:
    return shipments.invoice_totals(_tables(spark, root).fct_invoices)


def volumetric_totals(spark: SparkSession, root: str) -> DataFrame:
    return shipments.volumetric_totals(_tables(spark, root).fct_volumetric_data)


# ---- linehaul allocation ---------------------------------------------------


def trip_shipment_weight(spark: SparkSession, root: str) -> DataFrame:
    return allocation.trip_shipment_weight(_tables(spark, root).fct_linehaul_manifest)


def trip_totals(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return allocation.trip_totals(allocation.trip_shipment_weight(t.fct_linehaul_manifest))


def trip_cost_shares(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return allocation.trip_cost_shares(t.fct_linehaul_manifest, t.fct_linehaul_trips)


def shipment_linehaul_cost(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return allocation.shipment_linehaul_cost(t.fct_linehaul_manifest, t.fct_linehaul_trips)


def trip_cost_shares_cent_exact(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return allocation.trip_cost_shares_cent_exact(t.fct_linehaul_manifest, t.fct_linehaul_trips)


def allocate_by_volumetric_weight(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return allocation.allocate_by_volumetric_weight(
        t.fct_linehaul_manifest, t.fct_linehaul_trips, t.fct_volumetric_data
    )


# ---- per-shipment ----------------------------------------------------------


def shipment_branch_resolution(spark: SparkSession, root: str) -> DataFrame:
    return shipments.shipment_branch_resolution(_tables(spark, root))


def base_shipments(spark: SparkSession, root: str) -> DataFrame:
    return shipments.base_shipments(_tables(spark, root))


def shipment_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return revenue.shipment_revenue(shipments.active_shipments(t.fct_shipment))


def shipment_sla(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, root)
    return sla.shipment_sla(
        shipments.active_shipments(t.fct_shipment), t.fct_delivery_run_sheet, as_of
    )


def shipment_billing(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    dockets = shipments.active_shipments(t.fct_shipment).select("shipment_no")
    return billing.shipment_billing(t.fct_billing_details, t.fct_billing, dockets)


def shipment_receivables_ageing(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF):
    t = _tables(spark, root)
    return billing.shipment_receivables_ageing(
        shipments.active_shipments(t.fct_shipment), t.fct_billing_details, t.fct_billing, as_of
    )


# ---- the report ------------------------------------------------------------


def store_report(spark: SparkSession, root: str, df: DataFrame, name: str, as_of) -> DataFrame:
    """Write a report with gathered months for one clock, partitioned by booking month, and read it back.

    A further run for the same clock replaces the table.
    """
    table = StoredTable(spark, source_location(spark, root, name, as_of_tag(as_of)))
    table.replace_all(df.withColumn("shipment_month", month_start("shipment_date")), "shipment_month", gathered=True)
    return table.read().select(*report.REPORT_COLUMNS)


def shipment_metrics(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The report, stored by booking month for this clock, then returned."""
    df = report.shipment_metrics(_tables(spark, root), as_of=as_of, rules=DEFAULT_RULES, gather_months=True)
    return store_report(spark, root, df, "shipment_metrics", as_of)


def shipment_metrics_filtered(
    spark: SparkSession,
    root: str,
    start_date="2024-10-01 00:00:00",
    end_date="2024-12-31 23:59:59",
    customer_id=None,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """The report for a booking window and customer, as a dashboard calls it."""
    return report.shipment_metrics(
        _tables(spark, root),
        as_of=as_of,
        start_date=start_date,
        end_date=end_date,
        customer_id=customer_id,
    )


# ---- delivery performance ----------------------------------------------------


def attempts_per_shipment(spark: SparkSession, root: str) -> DataFrame:
    return delivery.attempts_per_shipment(_tables(spark, root).fct_delivery_run_sheet)


def daily_delivery_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return delivery.daily_delivery_outcomes(_tables(spark, root).fct_delivery_run_sheet)


def undelivered_reason_pareto(spark: SparkSession, root: str) -> DataFrame:
    return delivery.undelivered_reason_pareto(_tables(spark, root).fct_delivery_run_sheet)


def first_attempt_delivery_rate(spark: SparkSession, root: str) -> DataFrame:
    return delivery.first_attempt_delivery_rate(_tables(spark, root))


def branch_sla_performance(spark: SparkSession, root: str) -> DataFrame:
    return delivery.branch_sla_performance(_tables(spark, root))


def customer_sla_scorecard(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return delivery.customer_sla_scorecard(_tables(spark, root), as_of)


def excused_delay_impact(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return delivery.excused_delay_impact(_tables(spark, root), as_of)


def open_shipment_backlog(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return delivery.open_shipment_backlog(_tables(spark, root), as_of)


def sla_at_risk_watchlist(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return delivery.sla_at_risk_watchlist(_tables(spark, root), as_of)


# ---- receivables -------------------------------------------------------------


def ageing_summary(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return receivables.ageing_summary(_tables(spark, root), as_of)


def customer_ageing_summary(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return receivables.customer_ageing_summary(_tables(spark, root), as_of)


def credit_overdue_bills(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return receivables.credit_overdue_bills(_tables(spark, root), as_of)


def collections_monthly(spark: SparkSession, root: str) -> DataFrame:
    return receivables.collections_monthly(_tables(spark, root).fct_billing)


def unbilled_delivered_shipments(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return receivables.unbilled_delivered_shipments(_tables(spark, root), as_of)


def bill_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return receivables.bill_reconciliation(_tables(spark, root))


def billing_intake(spark: SparkSession, root: str) -> DataFrame:
    """Parse bill headers once per bill into a stored table, quarantining unreadable amounts.

    The parsed table keeps the original amount text beside the decimals;
    the quarantine table is read from it, so the headers are parsed once.
    """
    parsed = billing.parsed_bills(_tables(spark, root).fct_billing).withColumn(
        "amount_issues", billing.amount_issues()
    )
    bills, quarantine = (
        StoredTable(spark, source_location(spark, root, "billing_intake", part)) for part in ("bills", "quarantine")
    )
    bills.replace_all(parsed)
    quarantine.replace_all(bills.read().where(F.size("amount_issues") > 0))
    return bills.read().select(*billing.INTAKE_COLUMNS)


def customer_account_statements(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return accounts.customer_account_statements(_tables(spark, root).fct_billing, as_of)


def followup_call_outcomes(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, root)
    return accounts.followup_call_outcomes(t.fct_bill_followups, t.fct_billing, as_of)


# ---- commercial --------------------------------------------------------------


def customer_profitability_monthly(spark: SparkSession, root: str) -> DataFrame:
    return commercial.customer_profitability_monthly(_tables(spark, root))


def lane_profitability(spark: SparkSession, root: str) -> DataFrame:
    return commercial.lane_profitability(_tables(spark, root))


def lane_scorecard(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per lane and month, over the report for this clock."""
    return commercial.lane_scorecard(report.shipment_metrics(_tables(spark, root), as_of=as_of, rules=DEFAULT_RULES))


def revenue_ytd_by_fiscal_year(spark: SparkSession, root: str) -> DataFrame:
    return commercial.revenue_ytd_by_fiscal_year(_tables(spark, root))


def top_customers_monthly(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return commercial.top_customers_monthly(_tables(spark, root), k)


def gst_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return commercial.gst_reconciliation(_tables(spark, root).fct_shipment)


def oda_surcharge_summary(spark: SparkSession, root: str) -> DataFrame:
    return commercial.oda_surcharge_summary(_tables(spark, root))


def freight_rate_outliers(spark: SparkSession, root: str) -> DataFrame:
    return commercial.freight_rate_outliers(_tables(spark, root))


def lane_yield_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return commercial.lane_yield_percentiles(_tables(spark, root))


def revenue_cube(spark: SparkSession, root: str) -> DataFrame:
    return commercial.revenue_cube(_tables(spark, root))


def transit_time_by_lane(spark: SparkSession, root: str) -> DataFrame:
    return commercial.transit_time_by_lane(_tables(spark, root))


# ---- pickup and delivery runs --------------------------------------------------


def allocate_pickup_cost(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return runs.allocate_pickup_cost(t.fct_local_runs, t.fct_local_run_lines)


def allocate_delivery_cost(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return runs.allocate_delivery_cost(t.fct_local_runs, t.fct_local_run_lines, t.fct_delivery_run_sheet)


def door_to_door_cost(spark: SparkSession, root: str) -> DataFrame:
    return runs.door_to_door_cost(_tables(spark, root))


def failed_delivery_cost(spark: SparkSession, root: str) -> DataFrame:
    return runs.failed_delivery_cost(_tables(spark, root))


# ---- history -----------------------------------------------------------------


def shipment_event_timeline(spark: SparkSession, root: str) -> DataFrame:
    return history.shipment_event_timeline(_tables(spark, root))


def month_end_sla_history(spark: SparkSession, root: str) -> DataFrame:
    return history.month_end_sla_history(_tables(spark, root))


def late_delivery_causes(spark: SparkSession, root: str) -> DataFrame:
    return history.late_delivery_causes(_tables(spark, root))


# ---- planning ----------------------------------------------------------------


def branch_daily_throughput(spark: SparkSession, root: str) -> DataFrame:
    return planning.branch_daily_throughput(_tables(spark, root))


def customer_payment_behaviour(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, root)
    return planning.customer_payment_behaviour(t.fct_billing, t.dim_customer, as_of)


def lane_transit_forecast(spark: SparkSession, root: str, cutoff: str = "2024-10-07 00:00:00") -> DataFrame:
    return planning.lane_transit_forecast(_tables(spark, root), cutoff)


def lane_load_forecast(spark: SparkSession, root: str, cutoff: str = "2024-10-07 00:00:00") -> DataFrame:
    return planning.lane_load_forecast(_tables(spark, root), cutoff)


def cash_collection_forecast(spark: SparkSession, root: str, cutoff: str = "2024-10-07 00:00:00") -> DataFrame:
    return planning.cash_collection_forecast(_tables(spark, root).fct_billing, cutoff)


def customer_group_exposure(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return exposure.customer_group_exposure(t.dim_customer, t.fct_billing)


# ---- intake and integrity ----------------------------------------------------


def _split_store(spark: SparkSession, root: str, df: DataFrame, name: str, flag: str) -> DataFrame:
    """Publish the rows where ``flag`` is true as table ``clean`` and the others as ``quarantine``; return both."""
    tables = intake_tables(spark, root, name)
    clean, quarantine = tables.split(df, flag)
    tables.publish({"clean": clean, "quarantine": quarantine})
    return tables.read("clean").withColumn(flag, F.lit(True)).unionByName(tables.read("quarantine").withColumn(flag, F.lit(False)))


def intake_tables(spark: SparkSession, root: str, name: str) -> TableSet:
    """The tables of one intake job (``shipment_intake``, ``delivery_run_sheet_intake``): ``clean`` and ``quarantine``."""
    return TableSet(spark, source_location(spark, root, name, "tables"))


def shipment_intake_validation(spark: SparkSession, root: str) -> DataFrame:
    """Check every booking; store clean and quarantined bookings as two tables; return the verdicts."""
    t = _tables(spark, root)
    checked = quality.validated_shipments(t.fct_shipment, t.dim_customer, t.dim_pincode)
    return _split_store(spark, root, checked, "shipment_intake", "valid").select("id", "shipment_no", "issues", "valid")


def delivery_run_sheet_intake(spark: SparkSession, root: str) -> DataFrame:
    """Load attempts once per entry; store clean and quarantined attempts as two tables; return them all."""
    t = _tables(spark, root)
    checked = quality.run_sheet_intake(t.fct_delivery_run_sheet, t.fct_shipment).withColumn(
        "clean", F.size("issues") == 0
    )
    return _split_store(spark, root, checked, "delivery_run_sheet_intake", "clean").select(*quality.RUN_SHEET_INTAKE_COLUMNS)


def shipment_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return quality.shipment_duplicates(_tables(spark, root).fct_shipment)


def billing_integrity(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return quality.billing_integrity(t.fct_billing_details, t.fct_billing, t.fct_shipment)


def linehaul_integrity(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return linehaul.linehaul_integrity(t.fct_linehaul_manifest, t.fct_linehaul_trips, t.fct_shipment)


# ---- linehaul operations -----------------------------------------------------


def trip_cost_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return linehaul.trip_cost_reconciliation(t.fct_linehaul_manifest, t.fct_linehaul_trips)


def trip_utilization(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return linehaul.trip_utilization(t.fct_linehaul_manifest, t.fct_linehaul_trips, t.dim_vehicle)


def truck_reuse_plan(spark: SparkSession, root: str, min_hours: int = 24, max_hours: int = 96) -> DataFrame:
    t = _tables(spark, root)
    return truck_reuse.truck_reuse_plan(t.fct_linehaul_trips, t.dim_vehicle, min_hours, max_hours)


def vehicle_work_spells(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, root)
    return fleet.vehicle_work_spells(t.fct_linehaul_trips, t.fct_local_runs, t.dim_vehicle, as_of)


def shipment_linehaul_legs(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return linehaul.shipment_linehaul_legs(t.fct_linehaul_manifest, t.fct_linehaul_trips)


def branch_pair_linehaul_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return linehaul.branch_pair_linehaul_summary(t.fct_linehaul_manifest, t.fct_linehaul_trips)


def vehicle_load_factor_monthly(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return linehaul.vehicle_load_factor_monthly(t.fct_linehaul_manifest, t.fct_linehaul_trips, t.dim_vehicle)


def manifest_weight_variance(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return linehaul.manifest_weight_variance(t.fct_linehaul_manifest, t.fct_shipment)


# ---- graphs --------------------------------------------------------------------


def shipment_trip_components(spark: SparkSession, root: str) -> DataFrame:
    return graphs.shipment_trip_components(_tables(spark, root).fct_linehaul_manifest)


def bill_reconciliation_groups(spark: SparkSession, root: str) -> DataFrame:
    return graphs.bill_reconciliation_groups(_tables(spark, root).fct_billing_details)


def branch_hop_distance(spark: SparkSession, root: str) -> DataFrame:
    return graphs.branch_hop_distance(_tables(spark, root).fct_linehaul_trips)


# ---- estimates and samples -----------------------------------------------------


def approx_distinct_customers_per_lane(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_distinct_customers_per_lane(_tables(spark, root))


def approx_transit_percentiles_by_lane(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_transit_percentiles_by_lane(_tables(spark, root))


def top_destination_pincodes_approx(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return approximate.top_destination_pincodes(_tables(spark, root).fct_shipment, k)


def audit_sample_by_lane(spark: SparkSession, root: str, seed: int = 42, k: int = 5) -> DataFrame:
    return approximate.audit_sample_by_lane(_tables(spark, root), seed, k)


# ---- streams -------------------------------------------------------------------
# Each call processes every row present in the source folder and returns the
# kept-current table; a later call resumes from the stream's checkpoint.


def delivery_attempts_stream_latest(spark: SparkSession, root: str) -> DataFrame:
    return streams.delivery_attempts_stream_latest(spark, root)


def sla_status_stream(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return streams.sla_status_stream(spark, root, as_of)


def deadline_alert_stream(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return streams.deadline_alert_stream(spark, root, as_of)


def linehaul_cost_stream(spark: SparkSession, root: str) -> DataFrame:
    return streams.linehaul_cost_stream(spark, root)


def daily_delivery_outcomes_stream(spark: SparkSession, root: str) -> DataFrame:
    return streams.daily_delivery_outcomes_stream(spark, root)


def customer_outstanding_stream(spark: SparkSession, root: str) -> DataFrame:
    return streams.customer_outstanding_stream(spark, root)


# ---- learned estimates -----------------------------------------------------------


def transit_days_model(spark: SparkSession, root: str) -> DataFrame:
    return models.transit_days_model(_tables(spark, root))


def sla_breach_risk_model(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return models.sla_breach_risk_model(_tables(spark, root), as_of=as_of)


def bill_payment_risk_model(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, root)
    customers = dimensions.customer_master(t.dim_customer)
    return models.bill_payment_risk_model(t.fct_billing, t.fct_billing_details, customers, t.fct_bill_followups, as_of)
