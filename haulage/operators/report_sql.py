"""Reference SQL (DuckDB dialect) for the per-shipment operators and the report.

The clock is the default reporting instant; the CTE pieces below are
combined into one statement per result.
"""

from haulage.operators.allocation_sql import SHIPMENT_LINEHAUL_COST
from haulage.operators.dimensions_sql import (
    BRANCH_PER_PINCODE,
    CUSTOMER_MASTER,
    PINCODE_GEOGRAPHY,
    PINCODE_KEY,
)

AS_OF = "TIMESTAMP '2025-01-10 00:00:00'"
ACTIVE = "service_type_id IN (1, 3) AND coalesce(cancel_shipment, 0) = 0"
PLAIN_DECIMAL = (
    "CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+([.][0-9]+)?') "
    "THEN TRY_CAST(round(TRY_CAST(trim({c}, ' ') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) END"
)

INVOICE_TOTALS = f"""
SELECT shipment_no,
       CAST(sum(coalesce({PLAIN_DECIMAL.format(c='invoice_value')}, 0)) AS DECIMAL(18,2)) AS total_invoice_value,
       CAST(count(*) AS BIGINT) AS invoice_rows
FROM fct_invoices GROUP BY shipment_no
"""

VOLUMETRIC_TOTALS = """
SELECT shipment_id, shipment_no,
       CAST(sum(coalesce(pkgs, 0)) AS BIGINT) AS cft_packages,
       CAST(sum(coalesce(total_cft_weight, 0)) AS DECIMAL(18,3)) AS total_cft_weight,
       CAST(sum(coalesce(total_act_weight, 0)) AS DECIMAL(18,3)) AS total_act_weight_from_cft,
       CAST(sum(coalesce(selected_weight, 0)) AS DECIMAL(18,3)) AS selected_cft_weight
FROM fct_volumetric_data GROUP BY shipment_id, shipment_no
"""

LATEST_ATTEMPT = """
SELECT shipment_no, detail_id, delivery_status, undly_reason_id,
       delivery_date AS attempt_date, delivery_time AS attempt_time, delivered
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY shipment_no
    ORDER BY delivery_date DESC NULLS LAST, delivery_time DESC NULLS LAST, detail_id DESC) AS rn
  FROM fct_delivery_run_sheet
) WHERE rn = 1
"""

# Active bookings with geography, branches, lane and customer, as CTEs.
ROUTED_CTES = f"""
bpp AS ({BRANCH_PER_PINCODE}),
geo AS ({PINCODE_GEOGRAPHY}),
cm AS ({CUSTOMER_MASTER}),
sa AS (
  SELECT *, {PINCODE_KEY.format(c='bk_pincode')} AS bk_key, {PINCODE_KEY.format(c='dl_pincode')} AS dl_key
  FROM fct_shipment WHERE {ACTIVE}
),
routed AS (
  SELECT sa.*,
    og.city_name AS origin_city, og.zone_name AS origin_zone, og.surface_oda_id AS org_oda_type,
    dg.city_name AS dest_city, dg.zone_name AS dest_zone, dg.surface_oda_id AS dest_oda_type,
    coalesce(ob.branch_id, og.pickup_branch_id) AS origin_branch_id,
    CASE WHEN ob.branch_id IS NOT NULL THEN 'BranchMaster Pincode'
         WHEN og.pickup_branch_id IS NOT NULL THEN 'Pincode PickupBranchId Fallback'
         ELSE 'Origin Branch Not Mapped' END AS origin_branch_mapping_source,
    coalesce(db.branch_id, dg.delivery_branch_id) AS dest_branch_id,
    coalesce(og.zone_name, 'NA') || ' to ' || coalesce(dg.zone_name, 'NA') AS lane_name
  FROM sa
  LEFT JOIN geo og ON sa.bk_key = og.pincode
  LEFT JOIN geo dg ON sa.dl_key = dg.pincode
  LEFT JOIN bpp ob ON sa.bk_key = ob.branch_pincode
  LEFT JOIN bpp db ON sa.dl_key = db.branch_pincode
)
"""

SHIPMENT_BRANCH_RESOLUTION = f"""
WITH {ROUTED_CTES}
SELECT id AS shipment_id, shipment_no, origin_branch_id, origin_branch_mapping_source, dest_branch_id
FROM routed
"""

BASE_SHIPMENTS = f"""
WITH {ROUTED_CTES}, inv AS ({INVOICE_TOTALS})
SELECT r.id AS shipment_id, r.shipment_no, r.shipment_date, r.bill_to_id AS customer_id,
       cm.customer_name, cm.credit_days, r.origin_city, r.origin_zone, r.origin_branch_id,
       r.origin_branch_mapping_source, r.org_oda_type, r.dest_city, r.dest_zone, r.dest_branch_id,
       r.dest_oda_type, r.lane_name, r.pieces, r.actual_weight AS actual_weight_kg,
       r.charged_weight_round_off AS charged_weight_kg,
       CAST(round(coalesce(r.charged_weight_round_off, 0) * CAST(0.001 AS DECIMAL(4,3)), 3) AS DECIMAL(18,3)) AS charged_weight_mt,
       CAST(coalesce(nullif(inv.total_invoice_value, 0), r.declared_value) AS DECIMAL(18,2)) AS invoice_value
FROM routed r
LEFT JOIN cm ON r.bill_to_id = cm.customer_id
LEFT JOIN inv ON r.shipment_no = inv.shipment_no
"""

_PER_MT = (
    "CASE WHEN charged_weight_round_off > 0 THEN CAST(CAST("
    "sign(coalesce(sub_total, 0)) * ((2 * abs(CAST(coalesce(sub_total, 0) * 100 AS HUGEINT)) * 1000000"
    " + CAST(charged_weight_round_off * 1000 AS HUGEINT))"
    " // (2 * CAST(charged_weight_round_off * 1000 AS HUGEINT))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END"
)

REVENUE_COLUMNS = f"""
CAST(coalesce(rate, 0) AS DECIMAL(18,2)) AS rate_per_kg,
CAST(coalesce(basic_freight, 0) AS DECIMAL(18,2)) AS basic_freight,
CAST(coalesce(pickup_oda, 0) AS DECIMAL(18,2)) AS origin_oda_charge,
CAST(coalesce(destination_oda, 0) AS DECIMAL(18,2)) AS dest_oda_charge,
CAST(round(coalesce(pickup_oda, 0) + coalesce(destination_oda, 0), 2) AS DECIMAL(18,2)) AS total_oda_charge,
CAST(coalesce(cgst, 0) + coalesce(sgst, 0) + coalesce(igst, 0) AS DECIMAL(18,2)) AS erp_gst,
CAST(round(coalesce(sub_total, 0), 2) AS DECIMAL(18,2)) AS revenue_excl_gst,
CAST(round(coalesce(shipment_total, 0) - coalesce(sub_total, 0), 2) AS DECIMAL(18,2)) AS gst_amount,
CAST(round(coalesce(shipment_total, 0), 2) AS DECIMAL(18,2)) AS revenue_incl_gst,
{_PER_MT} AS revenue_per_mt
"""

SHIPMENT_REVENUE = f"""
SELECT id AS shipment_id, shipment_no, {REVENUE_COLUMNS}
FROM fct_shipment WHERE {ACTIVE}
"""

SLA_CTES = f"""
la AS ({LATEST_ATTEMPT}),
sl0 AS (
  SELECT s.id, s.shipment_no, s.shipment_date, s.est_dl_date AS edd, s.delivery_date, la.attempt_date,
         CASE WHEN la.undly_reason_id IN (13, 14, 23) THEN 1 ELSE 0 END AS extra_tat_days
  FROM fct_shipment s LEFT JOIN la ON s.shipment_no = la.shipment_no
  WHERE {ACTIVE}
),
sl AS (
  SELECT *,
    CASE WHEN delivery_date IS NOT NULL AND delivery_date <= final_edd THEN 'On-Time'
         WHEN delivery_date IS NOT NULL AND delivery_date > final_edd THEN 'SLA Breach'
         WHEN delivery_date IS NULL AND attempt_date > final_edd THEN 'SLA Breach'
         WHEN delivery_date IS NULL AND {AS_OF} > final_edd THEN 'SLA Breach'
         ELSE 'In-Transit' END AS sla_status,
    CAST(date_diff('day', CAST(shipment_date AS DATE), CAST(coalesce(delivery_date, {AS_OF}) AS DATE)) AS INTEGER)
      AS actual_transit_days
  FROM (SELECT *, edd + to_days(extra_tat_days) AS final_edd FROM sl0)
)
"""

SHIPMENT_SLA = f"""
WITH {SLA_CTES}
SELECT id AS shipment_id, shipment_no, edd, CAST(extra_tat_days AS INTEGER) AS extra_tat_days, final_edd,
       delivery_date, attempt_date, sla_status, actual_transit_days
FROM sl
"""

BILLS = f"""
SELECT fyear, bill_id, max(bill_number) AS bill_number, max(customer_id) AS customer_id,
       max(bill_date) AS bill_date, max(closing_date) AS closing_date,
       max({PLAIN_DECIMAL.format(c='grand_total')}) AS grand_total,
       max({PLAIN_DECIMAL.format(c='total_collected')}) AS total_collected,
       max({PLAIN_DECIMAL.format(c='balance_collectable')}) AS balance_collectable
FROM fct_billing GROUP BY fyear, bill_id
"""

SHIPMENT_BILLING = f"""
SELECT d.shipment_no, max(b.bill_id) AS bill_id, max(b.bill_number) AS bill_number,
       max(b.bill_date) AS bill_date, max(b.grand_total) AS bill_grand_total,
       max(b.total_collected) AS bill_total_collected,
       max(b.balance_collectable) AS bill_balance_collectable, max(b.closing_date) AS bill_closing_date
FROM fct_billing_details d
JOIN ({BILLS}) b ON d.bill_id = b.bill_id AND d.fyear = b.fyear
WHERE d.shipment_no IN (SELECT shipment_no FROM fct_shipment WHERE {ACTIVE})
GROUP BY d.shipment_no
"""

AGEING_CASE = f"""
CASE WHEN sb.bill_id IS NULL THEN 'Unbilled'
     WHEN sb.bill_balance_collectable <= 0 THEN 'Closed / Paid'
     WHEN date_diff('day', CAST(sb.bill_date AS DATE), CAST({AS_OF} AS DATE)) <= 5 THEN '0 - 5 Days'
     WHEN date_diff('day', CAST(sb.bill_date AS DATE), CAST({AS_OF} AS DATE)) BETWEEN 6 AND 10 THEN '6 - 10 Days'
     WHEN date_diff('day', CAST(sb.bill_date AS DATE), CAST({AS_OF} AS DATE)) BETWEEN 16 AND 30 THEN '16 - 30 Days'
     ELSE '> 30 Days' END
"""

SHIPMENT_RECEIVABLES_AGEING = f"""
WITH sb AS ({SHIPMENT_BILLING})
SELECT s.id AS shipment_id, s.shipment_no, sb.bill_number, sb.bill_date,
       CAST(coalesce(sb.bill_grand_total, 0) AS DECIMAL(18,2)) AS bill_grand_total,
       CAST(coalesce(sb.bill_balance_collectable, 0) AS DECIMAL(18,2)) AS outstanding_amount,
       {AGEING_CASE} AS pending_bill_ageing
FROM fct_shipment s LEFT JOIN sb ON s.shipment_no = sb.shipment_no
WHERE {ACTIVE}
"""

REPORT_SELECT = f"""
WITH {ROUTED_CTES}, {SLA_CTES},
sb AS ({SHIPMENT_BILLING}),
lc AS ({SHIPMENT_LINEHAUL_COST})
SELECT r.id AS shipment_id, r.shipment_no, r.shipment_date, cm.customer_name, r.origin_city,
       ob.branch_name AS origin_branch, r.dest_city, db.branch_name AS dest_branch, r.lane_name,
       r.pieces, r.actual_weight AS actual_weight_kg, r.charged_weight_round_off AS charged_weight_kg,
       v.vehicle_no, v.loading_capacity_kg,
       CAST(round(coalesce(r.sub_total, 0), 2) AS DECIMAL(18,2)) AS revenue_excl_gst,
       CAST(round(coalesce(r.shipment_total, 0) - coalesce(r.sub_total, 0), 2) AS DECIMAL(18,2)) AS gst_amount,
       CAST(round(coalesce(r.shipment_total, 0), 2) AS DECIMAL(18,2)) AS revenue_incl_gst,
       {_PER_MT.replace('sub_total', 'r.sub_total').replace('charged_weight_round_off', 'r.charged_weight_round_off')} AS revenue_per_mt,
       CAST(coalesce(lc.allocated_linehaul_cost, 0) AS DECIMAL(18,2)) AS allocated_linehaul_cost,
       sl.edd, sl.final_edd, sl.delivery_date, sl.attempt_date, sl.sla_status, sl.actual_transit_days,
       sb.bill_number, sb.bill_date,
       CAST(coalesce(sb.bill_grand_total, 0) AS DECIMAL(18,2)) AS bill_grand_total,
       CAST(coalesce(sb.bill_balance_collectable, 0) AS DECIMAL(18,2)) AS outstanding_amount,
       {AGEING_CASE} AS pending_bill_ageing
FROM routed r
JOIN sl ON sl.id = r.id
LEFT JOIN cm ON r.bill_to_id = cm.customer_id
LEFT JOIN dim_branch ob ON r.origin_branch_id = ob.id
LEFT JOIN dim_branch db ON r.dest_branch_id = db.id
LEFT JOIN dim_vehicle v ON r.vehicle_number_id = v.id
LEFT JOIN lc ON r.shipment_no = lc.shipment_no
LEFT JOIN sb ON r.shipment_no = sb.shipment_no
"""

SHIPMENT_METRICS = REPORT_SELECT

SHIPMENT_METRICS_FILTERED = (
    REPORT_SELECT
    + "WHERE r.shipment_date BETWEEN TIMESTAMP '2024-10-01 00:00:00' AND TIMESTAMP '2024-12-31 23:59:59'\n"
)
