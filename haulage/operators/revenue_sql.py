"""Reference SQL (DuckDB dialect) for the revenue summaries and checks."""

from haulage.operators.dimensions_sql import PINCODE_GEOGRAPHY, PINCODE_KEY
from haulage.operators.report_sql import ACTIVE, REVENUE_COLUMNS

GST_RECONCILIATION = """
WITH g AS (
  SELECT id, shipment_no, sub_total, shipment_total,
         shipment_total - sub_total AS reported_gst,
         coalesce(cgst, 0) + coalesce(sgst, 0) + coalesce(igst, 0) AS component_gst
  FROM fct_shipment WHERE shipment_total IS NOT NULL AND sub_total IS NOT NULL
)
SELECT id, shipment_no, sub_total, shipment_total,
       CAST(reported_gst AS DECIMAL(18,2)) AS reported_gst,
       CAST(component_gst AS DECIMAL(18,2)) AS component_gst,
       CAST(reported_gst - component_gst AS DECIMAL(18,2)) AS difference
FROM g WHERE reported_gst - component_gst <> 0
"""

ODA_SURCHARGE_SUMMARY = f"""
WITH geo AS ({PINCODE_GEOGRAPHY}),
s AS (
  SELECT s.*, og.surface_oda_id AS org_oda_type, dg.surface_oda_id AS dest_oda_type
  FROM fct_shipment s
  LEFT JOIN geo og ON og.pincode = {PINCODE_KEY.format(c='s.bk_pincode')}
  LEFT JOIN geo dg ON dg.pincode = {PINCODE_KEY.format(c='s.dl_pincode')}
  WHERE {ACTIVE.replace('service_type_id', 's.service_type_id').replace('cancel_shipment', 's.cancel_shipment')}
)
SELECT org_oda_type, dest_oda_type, CAST(count(*) AS BIGINT) AS shipments,
       CAST(count(*) FILTER (WHERE pickup_oda > 0) AS BIGINT) AS with_pickup_oda,
       CAST(count(*) FILTER (WHERE destination_oda > 0) AS BIGINT) AS with_dest_oda,
       CAST(sum(coalesce(pickup_oda, 0)) AS DECIMAL(18,2)) AS pickup_oda_total,
       CAST(sum(coalesce(destination_oda, 0)) AS DECIMAL(18,2)) AS dest_oda_total
FROM s GROUP BY 1, 2
"""

_ACTIVE_REVENUE = f"SELECT *, {REVENUE_COLUMNS} FROM fct_shipment WHERE {ACTIVE}"

REVENUE_YTD_BY_FISCAL_YEAR = f"""
WITH m AS (
  SELECT CAST(date_trunc('month', shipment_date) AS DATE) AS month, count(*) AS shipments,
         sum(revenue_excl_gst) AS revenue
  FROM ({_ACTIVE_REVENUE}) GROUP BY 1
), f AS (
  SELECT *, CAST(CASE WHEN month(month) >= 4 THEN year(month) ELSE year(month) - 1 END AS INTEGER) AS fiscal_year
  FROM m
)
SELECT fiscal_year, month, CAST(shipments AS BIGINT) AS shipments,
       CAST(revenue AS DECIMAL(18,2)) AS revenue_excl_gst,
       CAST(sum(revenue) OVER (PARTITION BY fiscal_year ORDER BY month) AS DECIMAL(18,2)) AS ytd_revenue_excl_gst
FROM f
"""

TOP_CUSTOMERS_MONTHLY = f"""
WITH r AS (
  SELECT CAST(date_trunc('month', shipment_date) AS DATE) AS month, bill_to_id, revenue_excl_gst
  FROM ({_ACTIVE_REVENUE})
), mt AS (SELECT month, sum(revenue_excl_gst) AS total FROM r GROUP BY month),
c AS (
  SELECT month, bill_to_id AS customer_id, sum(revenue_excl_gst) AS revenue, count(*) AS shipments
  FROM r WHERE bill_to_id IS NOT NULL GROUP BY 1, 2
), k AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC, customer_id ASC) AS rnk FROM c
)
SELECT k.month, CAST(rnk AS INTEGER) AS rank, customer_id, CAST(revenue AS DECIMAL(18,2)) AS revenue_excl_gst,
       CAST(shipments AS BIGINT) AS shipments,
       CASE WHEN mt.total <> 0 THEN CAST(revenue AS DOUBLE) / CAST(mt.total AS DOUBLE) END AS share_of_month
FROM k JOIN mt ON mt.month = k.month WHERE rnk <= 10
"""

SHIPMENT_DUPLICATES = f"""
SELECT shipment_no, CAST(count(*) AS BIGINT) AS booking_rows, list(id ORDER BY id) AS ids,
       CAST(count(*) FILTER (WHERE {ACTIVE}) AS BIGINT) AS active_rows,
       min(shipment_date) AS first_booked, max(shipment_date) AS last_booked
FROM fct_shipment GROUP BY shipment_no HAVING count(*) >= 2
"""
