"""Reference SQL (DuckDB dialect) for the receivables summaries.

Bills are the distinct (fyear, bill_id) headers with amounts read as
plain decimals; the clock is the default reporting instant.
"""

from haulage.operators.dimensions_sql import CUSTOMER_MASTER
from haulage.operators.report_sql import ACTIVE, AS_OF, BILLS, REVENUE_COLUMNS

AGE = f"date_diff('day', CAST(bill_date AS DATE), CAST({AS_OF} AS DATE))"

GAP_FREE_BUCKET = f"""
CASE WHEN balance_collectable <= 0 THEN 'Closed / Paid'
     WHEN {AGE} <= 5 THEN '0 - 5 Days'
     WHEN {AGE} BETWEEN 6 AND 10 THEN '6 - 10 Days'
     WHEN {AGE} BETWEEN 11 AND 15 THEN '11 - 15 Days'
     WHEN {AGE} BETWEEN 16 AND 30 THEN '16 - 30 Days'
     ELSE '> 30 Days' END
"""

COLLECTIONS_MONTHLY = f"""
SELECT CAST(date_trunc('month', bill_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS bills,
       CAST(sum(coalesce(grand_total, 0)) AS DECIMAL(18,2)) AS billed,
       CAST(sum(coalesce(total_collected, 0)) AS DECIMAL(18,2)) AS collected,
       CAST(sum(coalesce(balance_collectable, 0)) AS DECIMAL(18,2)) AS outstanding,
       CASE WHEN sum(coalesce(grand_total, 0)) > 0
            THEN CAST(sum(coalesce(total_collected, 0)) AS DOUBLE) / CAST(sum(coalesce(grand_total, 0)) AS DOUBLE)
       END AS collection_rate
FROM ({BILLS}) GROUP BY 1
"""

AGEING_SUMMARY = f"""
WITH b AS (
  SELECT * FROM ({BILLS}) b
  WHERE EXISTS (
    SELECT 1 FROM fct_billing_details d
    WHERE d.fyear = b.fyear AND d.bill_id = b.bill_id
      AND d.shipment_no IN (SELECT shipment_no FROM fct_shipment WHERE {ACTIVE}))
)
SELECT {GAP_FREE_BUCKET} AS bucket, CAST(count(*) AS BIGINT) AS bills,
       CAST(sum(coalesce(grand_total, 0)) AS DECIMAL(18,2)) AS grand_total,
       CAST(sum(coalesce(balance_collectable, 0)) AS DECIMAL(18,2)) AS outstanding_amount
FROM b GROUP BY 1
"""

CUSTOMER_AGEING_SUMMARY = f"""
WITH b AS (SELECT *, {GAP_FREE_BUCKET} AS bucket FROM ({BILLS}))
SELECT b.customer_id, b.bucket, max(cm.customer_name) AS customer_name, CAST(count(*) AS BIGINT) AS bills,
       CAST(sum(coalesce(b.balance_collectable, 0)) AS DECIMAL(18,2)) AS outstanding_amount
FROM b LEFT JOIN ({CUSTOMER_MASTER}) cm ON cm.customer_id = b.customer_id
GROUP BY b.customer_id, b.bucket
"""

CREDIT_OVERDUE_BILLS = f"""
WITH b AS (
  SELECT b.*, CAST(coalesce(cm.credit_days, 0) AS INTEGER) AS credit_days
  FROM ({BILLS}) b LEFT JOIN ({CUSTOMER_MASTER}) cm ON cm.customer_id = b.customer_id
), d AS (
  SELECT *, bill_date + to_days(credit_days) AS due_date FROM b
)
SELECT fyear, bill_id, bill_number, customer_id, bill_date, credit_days, due_date,
       CAST(balance_collectable AS DECIMAL(18,2)) AS outstanding_amount,
       CAST(date_diff('day', CAST(due_date AS DATE), CAST({AS_OF} AS DATE)) AS INTEGER) AS days_overdue
FROM d
WHERE balance_collectable > 0 AND bill_date IS NOT NULL
  AND date_diff('day', CAST(due_date AS DATE), CAST({AS_OF} AS DATE)) > 0
"""

UNBILLED_DELIVERED_SHIPMENTS = f"""
WITH billed_dockets AS (
  SELECT DISTINCT d.shipment_no FROM fct_billing_details d
  JOIN (SELECT DISTINCT fyear, bill_id FROM fct_billing) h ON h.fyear = d.fyear AND h.bill_id = d.bill_id
), rev AS (
  SELECT id, {REVENUE_COLUMNS} FROM fct_shipment
)
SELECT s.id AS shipment_id, s.shipment_no, s.bill_to_id AS customer_id, s.delivery_date, s.billed,
       rev.revenue_incl_gst,
       CAST(date_diff('day', CAST(s.delivery_date AS DATE), CAST({AS_OF} AS DATE)) AS INTEGER) AS days_since_delivery
FROM fct_shipment s JOIN rev ON rev.id = s.id
WHERE {ACTIVE.replace('service_type_id', 's.service_type_id').replace('cancel_shipment', 's.cancel_shipment')}
  AND s.delivery_date IS NOT NULL AND s.delivery_date <= {AS_OF}
  AND s.shipment_no NOT IN (SELECT shipment_no FROM billed_dockets)
"""

BILL_RECONCILIATION = f"""
WITH b AS ({BILLS}),
lines AS (SELECT DISTINCT fyear, bill_id, shipment_no FROM fct_billing_details),
docket_total AS (SELECT shipment_no, max(shipment_total) AS total FROM fct_shipment GROUP BY shipment_no),
per_bill AS (
  SELECT l.fyear, l.bill_id, count(*) AS line_dockets,
         count(*) FILTER (WHERE t.shipment_no IS NULL) AS unknown_dockets,
         sum(coalesce(t.total, 0)) AS shipments_total
  FROM lines l LEFT JOIN docket_total t ON t.shipment_no = l.shipment_no
  GROUP BY l.fyear, l.bill_id
)
SELECT b.fyear, b.bill_id, b.bill_number, b.customer_id, b.grand_total,
       CAST(coalesce(p.line_dockets, 0) AS BIGINT) AS line_dockets,
       CAST(coalesce(p.unknown_dockets, 0) AS BIGINT) AS unknown_dockets,
       CAST(coalesce(p.shipments_total, 0) AS DECIMAL(18,2)) AS shipments_total,
       CAST(b.grand_total - coalesce(p.shipments_total, 0) AS DECIMAL(18,2)) AS difference
FROM b LEFT JOIN per_bill p ON p.fyear = b.fyear AND p.bill_id = b.bill_id
"""

CUSTOMER_OUTSTANDING = f"""
SELECT customer_id, CAST(count(*) AS BIGINT) AS bills,
       CAST(count(*) FILTER (WHERE balance_collectable > 0) AS BIGINT) AS open_bills,
       CAST(sum(coalesce(grand_total, 0)) AS DECIMAL(18,2)) AS billed,
       CAST(sum(coalesce(balance_collectable, 0)) AS DECIMAL(18,2)) AS outstanding
FROM ({BILLS}) GROUP BY customer_id
"""
