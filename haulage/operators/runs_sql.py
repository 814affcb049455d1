"""Reference SQL (DuckDB dialect) for the costs of pickup and delivery runs.

Shares are whole numbers of millionths, rounded half away from zero.
"""

from haulage.operators.allocation_sql import SHIPMENT_LINEHAUL_COST, _round_div
from haulage.operators.report_sql import ACTIVE

RUN_SHARES = f"""
SELECT g.run_id, g.shipment_no, r.started_on, upper(trim(r.run_type)) AS run_type,
       CASE WHEN t.w > 0 THEN {_round_div('r.h * g.w * 10000', 't.w')} ELSE {_round_div('r.h * 10000', 't.c')} END AS micro
FROM (SELECT run_id, shipment_no, CAST(sum(coalesce(weight_kg, 0)) * 1000 AS HUGEINT) AS w
      FROM fct_local_run_lines GROUP BY run_id, shipment_no) g
JOIN (SELECT run_id, CAST(sum(coalesce(weight_kg, 0)) * 1000 AS HUGEINT) AS w, count(DISTINCT shipment_no) AS c
      FROM fct_local_run_lines GROUP BY run_id) t ON t.run_id = g.run_id
JOIN (SELECT *, CAST(coalesce(run_cost, 0) * 100 AS HUGEINT) AS h FROM fct_local_runs) r ON r.run_id = g.run_id
"""


def _cents(micro: str) -> str:
    return f"CAST(CAST({_round_div(f'coalesce({micro}, 0)', '10000')} AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2))"


DOOR_TO_DOOR_COST = f"""
WITH x AS ({RUN_SHARES}),
l AS (SELECT shipment_no, CAST(sum(micro) FILTER (WHERE run_type = 'PICKUP') AS HUGEINT) AS p,
             CAST(sum(micro) FILTER (WHERE run_type = 'DELIVERY') AS HUGEINT) AS d FROM x GROUP BY shipment_no),
h AS ({SHIPMENT_LINEHAUL_COST}),
j AS (SELECT s.id AS shipment_id, s.shipment_no, {_cents('l.p')} AS pickup_cost,
             coalesce(h.allocated_linehaul_cost, 0) AS linehaul_cost, {_cents('l.d')} AS delivery_cost,
             coalesce(s.sub_total, 0) AS revenue_excl_gst
      FROM (SELECT * FROM fct_shipment WHERE {ACTIVE}) s
      LEFT JOIN l ON l.shipment_no = s.shipment_no LEFT JOIN h ON h.shipment_no = s.shipment_no)
SELECT shipment_id, shipment_no, pickup_cost, linehaul_cost, delivery_cost,
       pickup_cost + linehaul_cost + delivery_cost AS total_cost, revenue_excl_gst,
       revenue_excl_gst - (pickup_cost + linehaul_cost + delivery_cost) AS margin
FROM j
"""

FAILED_DELIVERY_COST = f"""
WITH x AS (SELECT * FROM ({RUN_SHARES}) WHERE run_type = 'DELIVERY'),
y AS (SELECT x.*,
        NOT EXISTS (SELECT 1 FROM fct_local_run_lines l JOIN fct_delivery_run_sheet a ON a.detail_id = l.detail_id
                    WHERE l.run_id = x.run_id AND l.shipment_no = x.shipment_no AND a.delivered = 1) AS failed,
        EXISTS (SELECT 1 FROM fct_local_run_lines l JOIN fct_delivery_run_sheet a ON a.detail_id = l.detail_id
                WHERE l.run_id = x.run_id AND l.shipment_no = x.shipment_no AND a.undly_reason_id IN (13, 14, 23)) AS reason
      FROM x),
c AS (SELECT shipment_no, bill_to_id FROM fct_shipment
      QUALIFY row_number() OVER (PARTITION BY shipment_no ORDER BY id) = 1),
g AS (SELECT c.bill_to_id AS customer_id, CAST(date_trunc('month', y.started_on) AS DATE) AS month,
             count(*) AS docket_runs, count(*) FILTER (WHERE failed) AS failed_runs, CAST(sum(micro) AS HUGEINT) AS a,
             CAST(sum(micro) FILTER (WHERE failed) AS HUGEINT) AS f,
             CAST(sum(micro) FILTER (WHERE failed AND reason) AS HUGEINT) AS e
      FROM y LEFT JOIN c ON c.shipment_no = y.shipment_no GROUP BY 1, 2)
SELECT customer_id, month, docket_runs, failed_runs, {_cents('a')} AS delivery_cost, {_cents('f')} AS failed_cost,
       {_cents('e')} AS excused_cost
FROM g
"""
