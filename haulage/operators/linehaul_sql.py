"""Reference SQL (DuckDB dialect) for the linehaul operations views."""

from haulage.operators.allocation_sql import TRIP_COST_SHARES, TRIP_SHIPMENT_WEIGHT, TRIP_TOTALS

TRIP_UTILIZATION = f"""
WITH h AS (SELECT DISTINCT ON (fyear, trip_id) * FROM fct_linehaul_trips),
t AS ({TRIP_TOTALS})
SELECT h.fyear, h.trip_id, h.vehicle_number_id, h.departure_time, h.hire_amount, v.loading_capacity_kg,
       CAST(coalesce(t.trip_total_weight_kg, 0) AS DECIMAL(18,3)) AS loaded_weight_kg,
       CAST(coalesce(t.trip_shipment_count, 0) AS BIGINT) AS shipment_count,
       CASE WHEN v.loading_capacity_kg > 0
            THEN CAST(coalesce(t.trip_total_weight_kg, 0) AS DOUBLE) / CAST(v.loading_capacity_kg AS DOUBLE) END
         AS utilization,
       CASE WHEN h.hire_amount IS NOT NULL AND coalesce(t.trip_total_weight_kg, 0) > 0
            THEN CAST(h.hire_amount AS DOUBLE) / CAST(t.trip_total_weight_kg AS DOUBLE) END AS cost_per_kg
FROM h LEFT JOIN dim_vehicle v ON v.id = h.vehicle_number_id
LEFT JOIN t ON t.fyear = h.fyear AND t.trip_id = h.trip_id
"""

_HEADERS = "SELECT DISTINCT ON (fyear, trip_id) * FROM fct_linehaul_trips"

TRIP_COST_RECONCILIATION = f"""
WITH h AS (SELECT fyear, trip_id, count(*) AS header_rows, coalesce(max(hire_amount), 0) AS hire_amount
           FROM fct_linehaul_trips GROUP BY fyear, trip_id),
s AS (SELECT fyear, trip_id, sum(share) FILTER (WHERE shipment_no IS NOT NULL) AS known,
             sum(share) FILTER (WHERE shipment_no IS NULL) AS unknown FROM ({TRIP_COST_SHARES}) GROUP BY fyear, trip_id),
j AS (SELECT h.*, CAST(h.hire_amount * header_rows AS DECIMAL(18,2)) AS charged_hire,
             CAST(round(coalesce(s.known, 0), 2) AS DECIMAL(18,2)) AS allocated_to_shipments,
             CAST(round(coalesce(s.unknown, 0), 2) AS DECIMAL(18,2)) AS allocated_to_unknown
      FROM h LEFT JOIN s ON s.fyear = h.fyear AND s.trip_id = h.trip_id)
SELECT fyear, trip_id, header_rows, hire_amount, charged_hire, allocated_to_shipments, allocated_to_unknown,
       charged_hire - allocated_to_shipments - allocated_to_unknown AS unallocated
FROM j
"""

SHIPMENT_LINEHAUL_LEGS = f"""
WITH t AS (SELECT DISTINCT m.shipment_no, m.fyear, m.trip_id, h.departure_time, h.origin_branch_id, h.dest_branch_id
           FROM fct_linehaul_manifest m LEFT JOIN ({_HEADERS}) h ON h.fyear = m.fyear AND h.trip_id = m.trip_id
           WHERE m.shipment_no IS NOT NULL AND m.fyear IS NOT NULL AND m.trip_id IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY shipment_no ORDER BY departure_time NULLS LAST, fyear, trip_id) AS leg,
             count(*) OVER (PARTITION BY shipment_no) AS legs FROM t)
SELECT shipment_no, count(*) AS legs, list(trip_id ORDER BY leg) AS trip_ids, min(departure_time) AS first_departure,
       max(departure_time) AS last_departure, max(origin_branch_id) FILTER (WHERE leg = 1) AS first_origin_branch_id,
       max(dest_branch_id) FILTER (WHERE leg = legs) AS last_dest_branch_id
FROM n GROUP BY shipment_no
"""

BRANCH_PAIR_LINEHAUL_SUMMARY = f"""
WITH h AS ({_HEADERS}), t AS ({TRIP_TOTALS}),
d AS (SELECT h.origin_branch_id AS o, h.dest_branch_id AS d, count(DISTINCT m.shipment_no) AS dockets
      FROM h JOIN fct_linehaul_manifest m ON m.fyear = h.fyear AND m.trip_id = h.trip_id GROUP BY 1, 2),
g AS (SELECT origin_branch_id, dest_branch_id, count(*) AS trips, CAST(sum(coalesce(hire_amount, 0)) AS DECIMAL(18,2)) AS hire_amount,
             CAST(sum(coalesce(t.trip_total_weight_kg, 0)) AS DECIMAL(18,3)) AS loaded_weight_kg
      FROM h LEFT JOIN t ON t.fyear = h.fyear AND t.trip_id = h.trip_id GROUP BY 1, 2)
SELECT g.*, coalesce(d.dockets, 0) AS dockets
FROM g LEFT JOIN d ON d.o IS NOT DISTINCT FROM g.origin_branch_id AND d.d IS NOT DISTINCT FROM g.dest_branch_id
"""

VEHICLE_LOAD_FACTOR_MONTHLY = f"""
WITH h AS ({_HEADERS}), t AS ({TRIP_TOTALS}),
g AS (SELECT vehicle_number_id, CAST(date_trunc('month', departure_time) AS DATE) AS month, count(*) AS trips,
             CAST(sum(coalesce(t.trip_total_weight_kg, 0)) AS DECIMAL(18,3)) AS loaded_weight_kg
      FROM h LEFT JOIN t ON t.fyear = h.fyear AND t.trip_id = h.trip_id WHERE vehicle_number_id IS NOT NULL GROUP BY 1, 2)
SELECT g.*, v.loading_capacity_kg AS capacity_kg,
       CASE WHEN v.loading_capacity_kg > 0
            THEN CAST(loaded_weight_kg AS DOUBLE) / (CAST(v.loading_capacity_kg AS DOUBLE) * trips) END AS load_factor
FROM g LEFT JOIN dim_vehicle v ON v.id = g.vehicle_number_id
"""

MANIFEST_WEIGHT_VARIANCE = f"""
SELECT g.fyear, g.trip_id, g.shipment_no, g.shipment_linehaul_weight_kg AS loaded_weight_kg, b.w AS booked_weight_kg,
       CAST(g.shipment_linehaul_weight_kg AS DOUBLE) / CAST(b.w AS DOUBLE) AS ratio
FROM ({TRIP_SHIPMENT_WEIGHT}) g
JOIN (SELECT shipment_no, max(actual_weight) AS w FROM fct_shipment GROUP BY shipment_no) b ON b.shipment_no = g.shipment_no
WHERE b.w > 0
"""
