"""Reference SQL (DuckDB dialect) for the delivery summaries.

Each statement is an independent account of what the matching operator
returns; the test suite compares the two.
"""

from haulage.operators.report_sql import AS_OF, BASE_SHIPMENTS, SHIPMENT_SLA

ATTEMPTS = "SELECT DISTINCT ON (detail_id) * FROM fct_delivery_run_sheet"

DAILY_DELIVERY_OUTCOMES = f"""
SELECT CAST(delivery_date AS DATE) AS attempt_day,
       CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE delivered = 1) AS BIGINT) AS deliveries,
       CAST(count(*) FILTER (WHERE delivered = 0) AS BIGINT) AS failures,
       CAST(count(*) FILTER (WHERE delivered = 0 AND undly_reason_id IN (13, 14, 23)) AS BIGINT) AS excused_failures,
       CAST(count(DISTINCT shipment_no) AS BIGINT) AS dockets
FROM ({ATTEMPTS}) GROUP BY 1
"""

ATTEMPTS_PER_SHIPMENT = f"""
WITH d AS (
  SELECT shipment_no, count(*) AS n, max(CASE WHEN delivered = 1 THEN 1 ELSE 0 END) AS ok
  FROM ({ATTEMPTS}) GROUP BY shipment_no
)
SELECT CAST(n AS BIGINT) AS attempts, CAST(count(*) AS BIGINT) AS dockets,
       CAST(sum(ok) AS BIGINT) AS delivered_dockets
FROM d GROUP BY n
"""

UNDELIVERED_REASON_PARETO = f"""
WITH f AS (SELECT * FROM ({ATTEMPTS}) WHERE delivered = 0),
r AS (
  SELECT undly_reason_id, count(*) AS attempts, count(DISTINCT shipment_no) AS dockets,
         CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM f) AS share
  FROM f GROUP BY undly_reason_id
),
k AS (
  SELECT *, row_number() OVER (ORDER BY attempts DESC, undly_reason_id ASC NULLS LAST) AS rnk FROM r
)
SELECT undly_reason_id, CAST(attempts AS BIGINT) AS attempts, CAST(dockets AS BIGINT) AS dockets, share,
       CAST(rnk AS INTEGER) AS rank,
       sum(share) OVER (ORDER BY rnk ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM k
"""

FIRST_ATTEMPT_DELIVERY_RATE = f"""
WITH fa AS (
  SELECT shipment_no, delivered FROM (
    SELECT *, row_number() OVER (
      PARTITION BY shipment_no
      ORDER BY delivery_date ASC NULLS LAST, delivery_time ASC NULLS LAST, detail_id ASC NULLS LAST) AS rn
    FROM fct_delivery_run_sheet
  ) WHERE rn = 1
), b AS ({BASE_SHIPMENTS})
SELECT b.dest_branch_id, CAST(date_trunc('month', b.shipment_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS shipments,
       CAST(count(*) FILTER (WHERE fa.delivered = 1) AS BIGINT) AS first_attempt_delivered,
       CAST(count(*) FILTER (WHERE fa.delivered = 1) AS DOUBLE) / count(*) AS rate
FROM b JOIN fa ON fa.shipment_no = b.shipment_no
GROUP BY 1, 2
"""

TRANSIT_TIME_BY_LANE = f"""
WITH d AS (
  SELECT lane_name, s.mode_id,
         date_diff('day', CAST(b.shipment_date AS DATE), CAST(s.delivery_date AS DATE)) AS days
  FROM ({BASE_SHIPMENTS}) b JOIN fct_shipment s ON s.id = b.shipment_id
  WHERE s.delivery_date IS NOT NULL
)
SELECT lane_name, mode_id, CAST(count(*) AS BIGINT) AS shipments, avg(days) AS mean_days,
       CAST(quantile_cont(days, 0.5) AS DOUBLE) AS median_days, CAST(quantile_cont(days, 0.9) AS DOUBLE) AS p90_days,
       CAST(min(days) AS INTEGER) AS min_days, CAST(max(days) AS INTEGER) AS max_days
FROM d GROUP BY 1, 2
"""

# Active bookings with branch, customer, month and SLA status.
_JUDGED = f"""
SELECT b.shipment_id, b.shipment_no, b.customer_id, b.dest_branch_id, b.shipment_date,
       CAST(date_trunc('month', b.shipment_date) AS DATE) AS month,
       s.edd, s.final_edd, s.delivery_date, s.attempt_date, s.sla_status
FROM ({BASE_SHIPMENTS}) b JOIN ({SHIPMENT_SLA}) s ON s.shipment_id = b.shipment_id
"""
_STATUS_COUNTS = """count(*) FILTER (WHERE sla_status = 'On-Time') AS on_time,
       count(*) FILTER (WHERE sla_status = 'SLA Breach') AS sla_breach,
       count(*) FILTER (WHERE sla_status = 'In-Transit') AS {open}"""
_RATE = "CASE WHEN on_time + sla_breach > 0 THEN on_time / (on_time + sla_breach) END AS on_time_rate"

BRANCH_SLA_PERFORMANCE = f"""
SELECT *, {_RATE}
FROM (SELECT dest_branch_id, month, count(*) AS delivered, {_STATUS_COUNTS.format(open='no_edd')}
      FROM ({_JUDGED}) WHERE delivery_date IS NOT NULL GROUP BY 1, 2)
"""

CUSTOMER_SLA_SCORECARD = f"""
SELECT *, {_RATE}
FROM (SELECT customer_id, month, count(*) AS shipments, count(delivery_date) AS delivered, {_STATUS_COUNTS.format(open='in_transit')}
      FROM ({_JUDGED}) GROUP BY 1, 2)
"""

EXCUSED_DELAY_IMPACT = f"""
SELECT CASE WHEN delivery_date <= edd THEN 'On-Time'
            WHEN delivery_date > edd OR (delivery_date IS NULL AND (attempt_date > edd OR {AS_OF} > edd)) THEN 'SLA Breach'
            ELSE 'In-Transit' END AS status_without_extension, sla_status, count(*) AS shipments
FROM ({_JUDGED}) GROUP BY 1, 2
"""

OPEN_SHIPMENT_BACKLOG = f"""
WITH o AS (SELECT *, date_diff('day', CAST(shipment_date AS DATE), CAST({AS_OF} AS DATE)) AS age
           FROM ({_JUDGED}) WHERE delivery_date IS NULL AND shipment_date <= {AS_OF})
SELECT dest_branch_id,
       CASE WHEN age <= 2 THEN '0-2' WHEN age <= 5 THEN '3-5' WHEN age <= 10 THEN '6-10' WHEN age <= 30 THEN '11-30' ELSE '>30' END
         AS age_bucket,
       count(*) AS shipments, count(*) FILTER (WHERE final_edd < {AS_OF}) AS past_deadline
FROM o GROUP BY 1, 2
"""

SLA_AT_RISK_WATCHLIST = f"""
SELECT shipment_id, shipment_no, dest_branch_id, final_edd, attempt_date,
       date_diff('microsecond', {AS_OF}, final_edd) / 3600000000 AS hours_left
FROM ({_JUDGED})
WHERE sla_status = 'In-Transit' AND delivery_date IS NULL AND final_edd >= {AS_OF} AND final_edd < {AS_OF} + INTERVAL 24 HOUR
"""
