"""Reference SQL (DuckDB dialect) for the planning figures."""

from haulage.operators.dimensions_sql import CUSTOMER_MASTER
from haulage.operators.report_sql import ACTIVE, SHIPMENT_BRANCH_RESOLUTION

BRANCH_DAILY_THROUGHPUT = f"""
WITH r AS ({SHIPMENT_BRANCH_RESOLUTION}),
b AS (SELECT r.shipment_no, r.dest_branch_id, s.id, CAST(s.shipment_date AS DATE) AS day
      FROM r JOIN (SELECT * FROM fct_shipment WHERE {ACTIVE}) s ON s.id = r.shipment_id),
d AS (SELECT shipment_no, dest_branch_id FROM b QUALIFY row_number() OVER (PARTITION BY shipment_no ORDER BY id) = 1),
a AS (SELECT DISTINCT detail_id, shipment_no, CAST(delivery_date AS DATE) AS day, delivered FROM fct_delivery_run_sheet),
u AS (SELECT dest_branch_id, day, 1 AS b, 0 AS a, 0 AS d FROM b
      UNION ALL
      SELECT d.dest_branch_id, a.day, 0, 1, CASE WHEN a.delivered = 1 THEN 1 ELSE 0 END
      FROM a LEFT JOIN d ON d.shipment_no = a.shipment_no)
SELECT dest_branch_id, day, CAST(sum(b) AS BIGINT) AS bookings, CAST(sum(a) AS BIGINT) AS attempts,
       CAST(sum(d) AS BIGINT) AS deliveries
FROM u GROUP BY dest_branch_id, day
"""

CUSTOMER_PAYMENT_BEHAVIOUR = f"""
WITH m AS ({CUSTOMER_MASTER}),
b AS (SELECT DISTINCT fyear, bill_id, customer_id, CAST(bill_date AS DATE) AS billed, CAST(closing_date AS DATE) AS closed
      FROM fct_billing),
k AS (SELECT b.*, m.customer_name, coalesce(m.credit_days, 0) AS credit_days,
             b.billed + CAST(coalesce(m.credit_days, 0) AS INTEGER) AS due
      FROM b LEFT JOIN m ON m.customer_id = b.customer_id),
g AS (SELECT customer_id, max(customer_name) AS customer_name, max(credit_days) AS credit_days, count(*) AS bills,
             count(closed - billed) AS closed_bills, avg(closed - billed) AS mean_days_to_close,
             median(closed - billed) AS median_days_to_close,
             count(*) FILTER (WHERE due < DATE '2025-01-10') AS due_bills,
             count(*) FILTER (WHERE due < DATE '2025-01-10' AND closed <= due) AS paid_in_time
      FROM k GROUP BY customer_id)
SELECT *, CASE WHEN due_bills > 0 THEN paid_in_time / due_bills END AS share_in_time FROM g
"""
