"""Each job against an independent SQL statement of its result (DuckDB)."""

import pytest

from freight_data import data_dir, duck
from compare import assert_same
from haulage.operators import allocation_sql, dimensions_sql, report_sql
from haulage.plans import jobs

CASES = [
    ("branch_per_pincode", dimensions_sql.BRANCH_PER_PINCODE),
    ("pincode_geography", dimensions_sql.PINCODE_GEOGRAPHY),
    ("customer_master", dimensions_sql.CUSTOMER_MASTER),
    ("latest_attempt", report_sql.LATEST_ATTEMPT),
    ("invoice_totals", report_sql.INVOICE_TOTALS),
    ("volumetric_totals", report_sql.VOLUMETRIC_TOTALS),
    ("trip_shipment_weight", allocation_sql.TRIP_SHIPMENT_WEIGHT),
    ("trip_totals", allocation_sql.TRIP_TOTALS),
    ("trip_cost_shares", allocation_sql.TRIP_COST_SHARES),
    ("shipment_linehaul_cost", allocation_sql.SHIPMENT_LINEHAUL_COST),
    ("trip_cost_shares_cent_exact", allocation_sql.TRIP_COST_SHARES_CENT_EXACT),
    ("allocate_by_volumetric_weight", allocation_sql.ALLOCATE_BY_VOLUMETRIC_WEIGHT),
    ("shipment_branch_resolution", report_sql.SHIPMENT_BRANCH_RESOLUTION),
    ("base_shipments", report_sql.BASE_SHIPMENTS),
    ("shipment_revenue", report_sql.SHIPMENT_REVENUE),
    ("shipment_sla", report_sql.SHIPMENT_SLA),
    ("shipment_billing", report_sql.SHIPMENT_BILLING),
    ("shipment_receivables_ageing", report_sql.SHIPMENT_RECEIVABLES_AGEING),
    ("shipment_metrics", report_sql.SHIPMENT_METRICS),
    ("shipment_metrics_filtered", report_sql.SHIPMENT_METRICS_FILTERED),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, sql):
    df = getattr(jobs, name)(spark, data_dir(folder))
    assert_same(df, duck(folder), sql)
