"""Reference SQL (DuckDB dialect) for the account statements and the outcomes of collection calls."""

from haulage.operators.report_sql import AS_OF, BILLS

CUSTOMER_ACCOUNT_STATEMENTS = f"""
WITH b AS (SELECT customer_id, CAST(bill_date AS DATE) AS billed_on, coalesce(grand_total, 0) AS amount,
                  CASE WHEN closing_date < {AS_OF} THEN CAST(greatest(closing_date, bill_date) AS DATE) END AS settled_on
           FROM ({BILLS}) WHERE bill_date < {AS_OF}),
c AS (SELECT customer_id, date_trunc('month', min(billed_on)) AS first_month FROM b GROUP BY customer_id),
m AS (SELECT customer_id, CAST(unnest(generate_series(first_month, date_trunc('month', {AS_OF}), INTERVAL 1 MONTH)) AS DATE) AS month FROM c),
e AS (SELECT *, least(last_day(month), CAST({AS_OF} AS DATE)) AS month_end FROM m)
SELECT e.customer_id, month,
       CAST(coalesce(sum(amount) FILTER (WHERE billed_on < month AND (settled_on IS NULL OR settled_on >= month)), 0) AS DECIMAL(18,2)) AS opening_balance,
       CAST(coalesce(sum(amount) FILTER (WHERE billed_on >= month), 0) AS DECIMAL(18,2)) AS billed,
       CAST(coalesce(sum(amount) FILTER (WHERE settled_on BETWEEN month AND month_end), 0) AS DECIMAL(18,2)) AS settled,
       CAST(coalesce(sum(amount) FILTER (WHERE settled_on IS NULL OR settled_on > month_end), 0) AS DECIMAL(18,2)) AS closing_balance,
       CAST(coalesce(sum(amount) FILTER (WHERE (settled_on IS NULL OR settled_on > month_end) AND month_end - billed_on > 30), 0)
            AS DECIMAL(18,2)) AS over_30_days
FROM e JOIN b ON b.customer_id = e.customer_id AND billed_on <= month_end
GROUP BY e.customer_id, month
"""

FOLLOWUP_CALL_OUTCOMES = f"""
WITH b AS (SELECT fyear, bill_id, coalesce(grand_total, 0) AS amount, CASE WHEN closing_date < {AS_OF} THEN closing_date END AS closed
           FROM ({BILLS})),
c AS (SELECT f.*, amount, closed,
             row_number() OVER (PARTITION BY fyear, bill_id ORDER BY contacted_on, followup_id) AS k,
             count(*) OVER (PARTITION BY fyear, bill_id) AS calls_of_bill
      FROM fct_bill_followups f JOIN b USING (fyear, bill_id)
      WHERE contacted_on < {AS_OF} AND (closed IS NULL OR contacted_on <= closed)),
p AS (SELECT *, closed IS NOT NULL AND k = calls_of_bill AS paid, CAST(promised_date AS DATE) < CAST({AS_OF} AS DATE) AS due FROM c)
SELECT upper(trim(reply, ' ')) AS reply, CAST(k AS INTEGER) AS call_number, count(*) AS calls, count(*) FILTER (WHERE paid) AS paid_next,
       CAST(coalesce(sum(amount) FILTER (WHERE paid), 0) AS DECIMAL(18,2)) AS paid_amount,
       median(CAST(closed AS DATE) - CAST(contacted_on AS DATE)) FILTER (WHERE paid) AS median_days_to_payment,
       count(*) FILTER (WHERE due) AS promises_due,
       count(*) FILTER (WHERE due AND CAST(closed AS DATE) <= CAST(promised_date AS DATE)) AS promises_kept
FROM p GROUP BY 1, 2
"""
