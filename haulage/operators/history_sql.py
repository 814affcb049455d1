"""Reference SQL (DuckDB dialect) for the event timeline and the month-end history."""

from haulage.operators.report_sql import ACTIVE, AS_OF, BASE_SHIPMENTS, SHIPMENT_SLA

SHIPMENT_EVENT_TIMELINE = """
WITH t AS (SELECT *, trim(delivery_time, ' ') AS clock FROM fct_delivery_run_sheet WHERE delivered = 0),
a AS (SELECT shipment_no, CAST(CAST(delivery_date AS DATE) AS TIMESTAMP) + to_seconds(
        CASE WHEN regexp_full_match(clock, '([0-9]|[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
             THEN CAST(split_part(clock, ':', 1) AS INTEGER) * 3600 + CAST(split_part(clock, ':', 2) AS INTEGER) * 60
                  + CAST(split_part(clock, ':', 3) AS INTEGER) ELSE 0 END) AS attempted FROM t),
b AS (SELECT d.shipment_no, h.bill_date, h.closing_date
      FROM fct_billing_details d JOIN fct_billing h ON h.fyear = d.fyear AND h.bill_id = d.bill_id),
e AS (
  SELECT shipment_no, 1 AS rank, 'BOOKED' AS event, shipment_date AS event_time FROM fct_shipment
  UNION SELECT l.shipment_no, 2, 'PICKED UP', r.started_on
        FROM fct_local_run_lines l JOIN fct_local_runs r ON r.run_id = l.run_id AND upper(trim(r.run_type)) = 'PICKUP'
  UNION SELECT m.shipment_no, 3, 'DEPARTED', t.departure_time
        FROM fct_linehaul_manifest m JOIN fct_linehaul_trips t ON t.fyear = m.fyear AND t.trip_id = m.trip_id
  UNION SELECT shipment_no, 4, 'FAILED ATTEMPT', attempted FROM a
  UNION SELECT shipment_no, 5, 'DELIVERED', delivery_date FROM fct_shipment
  UNION SELECT shipment_no, 6, 'BILLED', bill_date FROM b
  UNION SELECT shipment_no, 7, 'PAID', closing_date FROM b)
SELECT shipment_no, CAST(row_number() OVER w AS INTEGER) AS step, event, event_time,
       date_diff('microsecond', lag(event_time) OVER w, event_time) / 3600000000 AS hours_since_previous
FROM e WHERE event_time IS NOT NULL AND shipment_no IN (SELECT shipment_no FROM fct_shipment)
WINDOW w AS (PARTITION BY shipment_no ORDER BY event_time, rank)
"""

MONTH_END_SLA_HISTORY = f"""
WITH s AS (SELECT * FROM fct_shipment WHERE {ACTIVE}),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(shipment_date)), date_trunc('month', max(shipment_date)),
             INTERVAL 1 MONTH)) AS DATE) AS month FROM s),
c AS (SELECT month, CAST(month + INTERVAL 1 MONTH AS TIMESTAMP) AS clock FROM m),
a AS (SELECT c.month, r.shipment_no, r.delivery_date, r.undly_reason_id
      FROM c JOIN fct_delivery_run_sheet r ON r.updated_on < c.clock
      QUALIFY row_number() OVER (PARTITION BY c.month, r.shipment_no ORDER BY r.delivery_date DESC NULLS LAST,
                                 r.delivery_time DESC NULLS LAST, r.detail_id DESC) = 1),
k AS (SELECT c.month, c.clock, CASE WHEN s.delivery_date < c.clock THEN s.delivery_date END AS d, a.delivery_date AS attempt,
             s.est_dl_date + to_days(CASE WHEN a.undly_reason_id IN (13, 14, 23) THEN 1 ELSE 0 END) AS edd
      FROM c JOIN s ON s.shipment_date < c.clock AND (s.delivery_date IS NULL OR s.delivery_date >= c.month)
      LEFT JOIN a ON a.month = c.month AND a.shipment_no = s.shipment_no)
SELECT c.month, count(k.month) AS workload,
       count(*) FILTER (WHERE d <= edd) AS delivered_on_time,
       count(*) FILTER (WHERE d > edd) AS delivered_late,
       count(*) FILTER (WHERE d IS NOT NULL AND edd IS NULL) AS delivered_no_edd,
       count(*) FILTER (WHERE k.month IS NOT NULL AND d IS NULL AND (coalesce(attempt > edd, false) OR coalesce(k.clock > edd, false))) AS open_late,
       count(*) FILTER (WHERE k.month IS NOT NULL AND d IS NULL AND NOT (coalesce(attempt > edd, false) OR coalesce(k.clock > edd, false))) AS open_in_time
FROM c LEFT JOIN k ON k.month = c.month GROUP BY c.month
"""

LATE_DELIVERY_CAUSES = f"""
WITH s AS (SELECT b.lane_name, l.shipment_id, l.shipment_no, l.delivery_date, l.sla_status
           FROM ({BASE_SHIPMENTS}) b JOIN ({SHIPMENT_SLA}) l ON l.shipment_id = b.shipment_id WHERE l.delivery_date IS NOT NULL),
e AS (SELECT s.*, t.step, t.event, t.event_time FROM s JOIN ({SHIPMENT_EVENT_TIMELINE}) t ON t.shipment_no = s.shipment_no
      WHERE t.event NOT IN ('BILLED', 'PAID') AND t.event_time <= s.delivery_date),
p AS (SELECT lane_name, shipment_id, sla_status, lag(event) OVER w || ' > ' || event AS span,
             date_diff('microsecond', lag(event_time) OVER w, event_time) / 3600000000 AS hours
      FROM e WINDOW w AS (PARTITION BY shipment_id ORDER BY step)),
u AS (SELECT lane_name, span, median(hours) AS usual FROM p WHERE sla_status = 'On-Time' AND span IS NOT NULL GROUP BY ALL)
SELECT p.lane_name, p.span, count(DISTINCT shipment_id) AS late_shipments, coalesce(any_value(usual), 0) AS usual_hours,
       sum(greatest(hours - coalesce(usual, 0), 0)) AS lost_hours
FROM p LEFT JOIN u ON u.lane_name = p.lane_name AND u.span = p.span
WHERE sla_status = 'SLA Breach' AND p.span IS NOT NULL GROUP BY p.lane_name, p.span
"""

DEADLINE_ALERTS = f"""
WITH s AS (SELECT * FROM fct_shipment WHERE {ACTIVE} AND est_dl_date IS NOT NULL),
a AS (SELECT DISTINCT detail_id, shipment_no, updated_on, delivery_date, delivery_time, undly_reason_id FROM fct_delivery_run_sheet),
k AS (SELECT s.id, a.undly_reason_id AS reason FROM s JOIN a ON a.shipment_no = s.shipment_no AND a.updated_on <= s.est_dl_date
      QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY a.delivery_date DESC NULLS LAST, a.delivery_time DESC NULLS LAST,
                                 a.detail_id DESC) = 1),
d AS (SELECT s.id, s.shipment_no, s.delivery_date,
             s.est_dl_date + to_days(CASE WHEN k.reason IN (13, 14, 23) THEN 1 ELSE 0 END) AS deadline
      FROM s LEFT JOIN k ON k.id = s.id)
SELECT d.id AS shipment_id, d.shipment_no, d.deadline, count(DISTINCT a.detail_id) AS attempts_before, d.delivery_date,
       date_diff('microsecond', d.deadline, d.delivery_date) / 3600000000 AS hours_late
FROM d LEFT JOIN a ON a.shipment_no = d.shipment_no AND a.updated_on <= d.deadline
WHERE d.deadline < {AS_OF} AND (d.delivery_date IS NULL OR d.delivery_date > d.deadline)
GROUP BY d.id, d.shipment_no, d.deadline, d.delivery_date
"""
