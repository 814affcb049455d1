"""Reference SQL (DuckDB dialect) for the commercial summaries built on the report."""

from haulage.operators.allocation_sql import SHIPMENT_LINEHAUL_COST
from haulage.operators.dimensions_sql import CUSTOMER_MASTER
from haulage.operators.report_sql import ACTIVE, BASE_SHIPMENTS, SHIPMENT_METRICS

LANE_SCORECARD = f"""
SELECT lane_name, CAST(date_trunc('month', shipment_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS shipments,
       CAST(sum(coalesce(charged_weight_kg, 0)) AS DECIMAL(18,3)) AS charged_weight_kg,
       CAST(sum(coalesce(revenue_excl_gst, 0)) AS DECIMAL(18,2)) AS revenue_excl_gst,
       CAST(sum(coalesce(allocated_linehaul_cost, 0)) AS DECIMAL(18,2)) AS allocated_linehaul_cost,
       CAST(count(*) FILTER (WHERE sla_status = 'On-Time') AS BIGINT) AS on_time,
       CAST(count(*) FILTER (WHERE sla_status = 'SLA Breach') AS BIGINT) AS sla_breach,
       CAST(count(*) FILTER (WHERE sla_status = 'In-Transit') AS BIGINT) AS in_transit
FROM ({SHIPMENT_METRICS}) GROUP BY 1, 2
"""

CUSTOMER_PROFITABILITY_MONTHLY = f"""
WITH c AS ({SHIPMENT_LINEHAUL_COST}), m AS ({CUSTOMER_MASTER}),
g AS (SELECT s.bill_to_id AS customer_id, CAST(date_trunc('month', s.shipment_date) AS DATE) AS month, count(*) AS shipments,
             CAST(sum(coalesce(s.sub_total, 0)) AS DECIMAL(18,2)) AS revenue_excl_gst,
             CAST(sum(coalesce(c.allocated_linehaul_cost, 0)) AS DECIMAL(18,2)) AS allocated_linehaul_cost
      FROM (SELECT * FROM fct_shipment WHERE {ACTIVE}) s LEFT JOIN c ON c.shipment_no = s.shipment_no GROUP BY 1, 2)
SELECT g.customer_id, m.customer_name, month, shipments, revenue_excl_gst, allocated_linehaul_cost,
       revenue_excl_gst - allocated_linehaul_cost AS margin
FROM g LEFT JOIN m ON m.customer_id = g.customer_id
"""

LANE_PROFITABILITY = f"""
WITH g AS (SELECT lane_name, CAST(year(shipment_date - INTERVAL 3 MONTH) AS INTEGER) AS fiscal_year, count(*) AS shipments,
             CAST(sum(coalesce(charged_weight_kg, 0)) AS DECIMAL(18,3)) AS charged_weight_kg,
             CAST(sum(revenue_excl_gst) AS DECIMAL(18,2)) AS revenue_excl_gst,
             CAST(sum(allocated_linehaul_cost) AS DECIMAL(18,2)) AS allocated_linehaul_cost
      FROM ({SHIPMENT_METRICS}) GROUP BY 1, 2)
SELECT *, revenue_excl_gst - allocated_linehaul_cost AS margin,
       CASE WHEN charged_weight_kg > 0
            THEN CAST(revenue_excl_gst - allocated_linehaul_cost AS DOUBLE) / CAST(charged_weight_kg AS DOUBLE) END AS margin_per_kg
FROM g
"""

LANE_YIELD_PERCENTILES = f"""
SELECT lane_name, count(*) AS shipments, quantile_cont(v, 0.1) AS p10, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.9) AS p90
FROM (SELECT lane_name, CAST(revenue_per_mt AS DOUBLE) AS v FROM ({SHIPMENT_METRICS}) WHERE revenue_per_mt IS NOT NULL)
GROUP BY lane_name
"""

FREIGHT_RATE_OUTLIERS = f"""
WITH b AS ({BASE_SHIPMENTS}),
y AS (SELECT s.id AS shipment_id, s.shipment_no, b.lane_name,
             CAST(s.sub_total AS DOUBLE) / CAST(s.charged_weight_round_off AS DOUBLE) AS yield_per_kg
      FROM b JOIN fct_shipment s ON s.id = b.shipment_id WHERE s.sub_total IS NOT NULL AND s.charged_weight_round_off > 0),
m AS (SELECT lane_name, median(yield_per_kg) AS lane_median FROM y GROUP BY lane_name),
d AS (SELECT lane_name, median(abs(yield_per_kg - lane_median)) AS lane_mad FROM y JOIN m USING (lane_name) GROUP BY lane_name)
SELECT shipment_id, shipment_no, lane_name, yield_per_kg, lane_median, lane_mad,
       (yield_per_kg - lane_median) / (1.4826 * lane_mad) AS robust_z
FROM y JOIN m USING (lane_name) JOIN d USING (lane_name)
WHERE lane_mad > 0 AND abs((yield_per_kg - lane_median) / (1.4826 * lane_mad)) > 3.5
"""

REVENUE_CUBE = f"""
WITH s AS (SELECT b.lane_name, f.bill_to_id AS customer_id, CAST(date_trunc('month', f.shipment_date) AS DATE) AS month,
                  coalesce(f.charged_weight_round_off, 0) AS kg, coalesce(f.sub_total, 0) AS revenue
           FROM ({BASE_SHIPMENTS}) b JOIN fct_shipment f ON f.id = b.shipment_id)
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(lane_name) = 0 THEN 'lane_name' END,
                                 CASE WHEN grouping(customer_id) = 0 THEN 'customer_id' END,
                                 CASE WHEN grouping(month) = 0 THEN 'month' END), ''), 'total') AS grouped_by,
       lane_name, customer_id, month, count(*) AS shipments, count(DISTINCT customers.id) AS customers,
       CAST(sum(kg) AS DECIMAL(18,3)) AS charged_weight_kg, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue_excl_gst
FROM (SELECT *, {{'id': customer_id}} AS customers FROM s) GROUP BY CUBE (lane_name, customer_id, month)
"""
