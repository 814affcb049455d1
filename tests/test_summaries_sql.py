"""Summary jobs against independent SQL statements of their results (DuckDB)."""

import pytest

from freight_data import data_dir, duck
from compare import assert_same
from haulage.operators import (
    accounts_sql,
    commercial_sql,
    delivery_sql,
    fleet_sql,
    history_sql,
    linehaul_sql,
    planning_sql,
    receivables_sql,
    revenue_sql,
    runs_sql,
)
from haulage.plans import jobs

CASES = [
    ("daily_delivery_outcomes", delivery_sql.DAILY_DELIVERY_OUTCOMES),
    ("attempts_per_shipment", delivery_sql.ATTEMPTS_PER_SHIPMENT),
    ("undelivered_reason_pareto", delivery_sql.UNDELIVERED_REASON_PARETO),
    ("collections_monthly", receivables_sql.COLLECTIONS_MONTHLY),
    ("ageing_summary", receivables_sql.AGEING_SUMMARY),
    ("customer_ageing_summary", receivables_sql.CUSTOMER_AGEING_SUMMARY),
    ("credit_overdue_bills", receivables_sql.CREDIT_OVERDUE_BILLS),
    ("unbilled_delivered_shipments", receivables_sql.UNBILLED_DELIVERED_SHIPMENTS),
    ("bill_reconciliation", receivables_sql.BILL_RECONCILIATION),
    ("gst_reconciliation", revenue_sql.GST_RECONCILIATION),
    ("oda_surcharge_summary", revenue_sql.ODA_SURCHARGE_SUMMARY),
    ("revenue_ytd_by_fiscal_year", revenue_sql.REVENUE_YTD_BY_FISCAL_YEAR),
    ("top_customers_monthly", revenue_sql.TOP_CUSTOMERS_MONTHLY),
    ("trip_utilization", linehaul_sql.TRIP_UTILIZATION),
    ("first_attempt_delivery_rate", delivery_sql.FIRST_ATTEMPT_DELIVERY_RATE),
    ("transit_time_by_lane", delivery_sql.TRANSIT_TIME_BY_LANE),
    ("shipment_duplicates", revenue_sql.SHIPMENT_DUPLICATES),
    ("customer_outstanding_stream", receivables_sql.CUSTOMER_OUTSTANDING),
    ("lane_scorecard", commercial_sql.LANE_SCORECARD),
    ("vehicle_work_spells", fleet_sql.VEHICLE_WORK_SPELLS),
    ("branch_daily_throughput", planning_sql.BRANCH_DAILY_THROUGHPUT),
    ("customer_payment_behaviour", planning_sql.CUSTOMER_PAYMENT_BEHAVIOUR),
    ("door_to_door_cost", runs_sql.DOOR_TO_DOOR_COST),
    ("failed_delivery_cost", runs_sql.FAILED_DELIVERY_COST),
    ("shipment_event_timeline", history_sql.SHIPMENT_EVENT_TIMELINE),
    ("month_end_sla_history", history_sql.MONTH_END_SLA_HISTORY),
    ("customer_profitability_monthly", commercial_sql.CUSTOMER_PROFITABILITY_MONTHLY),
    ("lane_profitability", commercial_sql.LANE_PROFITABILITY),
    ("lane_yield_percentiles", commercial_sql.LANE_YIELD_PERCENTILES),
    ("freight_rate_outliers", commercial_sql.FREIGHT_RATE_OUTLIERS),
    ("branch_sla_performance", delivery_sql.BRANCH_SLA_PERFORMANCE),
    ("customer_sla_scorecard", delivery_sql.CUSTOMER_SLA_SCORECARD),
    ("excused_delay_impact", delivery_sql.EXCUSED_DELAY_IMPACT),
    ("open_shipment_backlog", delivery_sql.OPEN_SHIPMENT_BACKLOG),
    ("sla_at_risk_watchlist", delivery_sql.SLA_AT_RISK_WATCHLIST),
    ("trip_cost_reconciliation", linehaul_sql.TRIP_COST_RECONCILIATION),
    ("shipment_linehaul_legs", linehaul_sql.SHIPMENT_LINEHAUL_LEGS),
    ("branch_pair_linehaul_summary", linehaul_sql.BRANCH_PAIR_LINEHAUL_SUMMARY),
    ("vehicle_load_factor_monthly", linehaul_sql.VEHICLE_LOAD_FACTOR_MONTHLY),
    ("manifest_weight_variance", linehaul_sql.MANIFEST_WEIGHT_VARIANCE),
    ("customer_account_statements", accounts_sql.CUSTOMER_ACCOUNT_STATEMENTS),
    ("followup_call_outcomes", accounts_sql.FOLLOWUP_CALL_OUTCOMES),
    ("revenue_cube", commercial_sql.REVENUE_CUBE),
    ("late_delivery_causes", history_sql.LATE_DELIVERY_CAUSES),
    ("deadline_alert_stream", history_sql.DEADLINE_ALERTS),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_summary_matches_sql(spark, folder, name, sql):
    df = getattr(jobs, name)(spark, data_dir(folder))
    assert_same(df, duck(folder), sql)
