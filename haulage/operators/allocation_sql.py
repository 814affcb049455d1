"""Reference SQL (DuckDB dialect) for the linehaul allocation operators.

Shares are computed with whole numbers (hire in cents, weights in grams)
so the result is exact: the share in millionths is the half-up rounded
quotient, which the SQL writes as (2|n| + d) // (2d) with the sign restored.
"""

LINE_WEIGHT = "CASE WHEN total_weight > 0 THEN total_weight ELSE coalesce(wtloaded, 0) END"

TRIP_SHIPMENT_WEIGHT = f"""
SELECT fyear, trip_id, shipment_no,
       CAST(sum({LINE_WEIGHT}) AS DECIMAL(18,3)) AS shipment_linehaul_weight_kg
FROM fct_linehaul_manifest WHERE trip_id IS NOT NULL
GROUP BY fyear, trip_id, shipment_no
"""

TRIP_TOTALS = f"""
SELECT fyear, trip_id,
       CAST(sum(shipment_linehaul_weight_kg) AS DECIMAL(18,3)) AS trip_total_weight_kg,
       CAST(count(DISTINCT shipment_no) AS BIGINT) AS trip_shipment_count
FROM ({TRIP_SHIPMENT_WEIGHT}) g GROUP BY fyear, trip_id
"""


def _round_div(n: str, d: str) -> str:
    return f"(sign({n}) * ((2 * abs({n}) + ({d})) // (2 * ({d}))))"


def _floor_div(n: str, d: str) -> str:
    return f"(CASE WHEN {n} >= 0 THEN {n} // {d} ELSE -((-({n}) + {d} - 1) // {d}) END)"


SHARE_FRAME = f"""
WITH g AS ({TRIP_SHIPMENT_WEIGHT}),
t AS ({TRIP_TOTALS}),
h AS (
  SELECT fyear, trip_id, sum(coalesce(hire_amount, 0)) AS hire_total, count(*) AS header_rows
  FROM fct_linehaul_trips GROUP BY fyear, trip_id
),
j AS (
  SELECT g.fyear, g.trip_id, g.shipment_no, g.shipment_linehaul_weight_kg AS w,
         coalesce(t.trip_total_weight_kg, 0) AS big_w,
         coalesce(t.trip_shipment_count, 0) AS c,
         coalesce(h.hire_total, 0) AS hire,
         coalesce(h.header_rows, 0) AS header_rows,
         CAST(coalesce(h.hire_total, 0) * 100 AS HUGEINT) AS hc,
         CAST(g.shipment_linehaul_weight_kg * 1000 AS HUGEINT) AS wg,
         CAST(coalesce(t.trip_total_weight_kg, 0) * 1000 AS HUGEINT) AS big_wg
  FROM g
  LEFT JOIN t ON g.fyear = t.fyear AND g.trip_id = t.trip_id
  LEFT JOIN h ON g.fyear = h.fyear AND g.trip_id = h.trip_id
),
s AS (
  SELECT *,
    CAST(CASE WHEN big_w > 0 THEN {_round_div('hc * wg * 10000', 'big_wg')}
              WHEN c > 0 THEN {_round_div('hc * 10000', 'c')}
              ELSE 0 END AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS share_raw
  FROM j
)
"""

TRIP_COST_SHARES = SHARE_FRAME + """
SELECT fyear, trip_id, shipment_no, w AS shipment_weight_kg,
       CAST(big_w AS DECIMAL(18,3)) AS trip_weight_kg, CAST(c AS BIGINT) AS trip_shipment_count,
       CAST(hire AS DECIMAL(18,2)) AS hire_amount, CAST(share_raw AS DECIMAL(24,6)) AS share
FROM s
"""

SHIPMENT_LINEHAUL_COST = SHARE_FRAME + """
SELECT shipment_no,
       CAST(round(sum(CAST(share_raw AS DECIMAL(24,6))), 2) AS DECIMAL(18,2)) AS allocated_linehaul_cost,
       CAST(sum(w * greatest(header_rows, 1)) AS DECIMAL(18,3)) AS total_linehaul_weight_kg
FROM s WHERE shipment_no IS NOT NULL GROUP BY shipment_no
"""

TRIP_COST_SHARES_CENT_EXACT = SHARE_FRAME + f""",
e AS (
  SELECT *,
    CASE WHEN big_w > 0 THEN hc * wg WHEN c > 0 THEN hc ELSE 0 END AS num,
    CASE WHEN big_w > 0 THEN big_wg WHEN c > 0 THEN c ELSE 1 END AS den,
    count(*) OVER (PARTITION BY fyear, trip_id) AS groups_n
  FROM s
),
f AS (
  SELECT *,
    {_floor_div('num', 'den')} AS base_cents,
    num - den * {_floor_div('num', 'den')} AS rem,
    CASE WHEN big_w > 0 THEN hc WHEN c > 0 THEN {_round_div('hc * groups_n', 'c')} ELSE 0 END AS trip_cents
  FROM e
),
k AS (
  SELECT *, trip_cents - sum(base_cents) OVER (PARTITION BY fyear, trip_id) AS missing,
         row_number() OVER (PARTITION BY fyear, trip_id ORDER BY rem DESC, shipment_no ASC NULLS LAST) AS pos
  FROM f
)
SELECT fyear, trip_id, shipment_no,
       CAST(CAST(base_cents + CASE WHEN pos <= missing THEN 1 ELSE 0 END AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS share_cents
FROM k
"""

ALLOCATE_BY_VOLUMETRIC_WEIGHT = f"""
WITH v AS (
  SELECT shipment_no, sum(coalesce(total_cft_weight, 0)) AS cft FROM fct_volumetric_data GROUP BY shipment_no
),
g AS (
  SELECT DISTINCT fyear, trip_id, shipment_no FROM fct_linehaul_manifest WHERE trip_id IS NOT NULL
),
gw AS (
  SELECT g.*, CAST(coalesce(v.cft, 0) AS DECIMAL(18,3)) AS w
  FROM g LEFT JOIN v ON g.shipment_no = v.shipment_no
),
t AS (
  SELECT fyear, trip_id, sum(w) AS big_w, count(DISTINCT shipment_no) AS c FROM gw GROUP BY fyear, trip_id
),
h AS (
  SELECT fyear, trip_id, sum(coalesce(hire_amount, 0)) AS hire_total FROM fct_linehaul_trips GROUP BY fyear, trip_id
),
j AS (
  SELECT gw.*, coalesce(t.big_w, 0) AS bw, coalesce(t.c, 0) AS cc,
         CAST(coalesce(h.hire_total, 0) * 100 AS HUGEINT) AS hc,
         CAST(gw.w * 1000 AS HUGEINT) AS wg, CAST(coalesce(t.big_w, 0) * 1000 AS HUGEINT) AS big_wg
  FROM gw
  LEFT JOIN t ON gw.fyear = t.fyear AND gw.trip_id = t.trip_id
  LEFT JOIN h ON gw.fyear = h.fyear AND gw.trip_id = h.trip_id
),
s AS (
  SELECT *,
    CAST(CASE WHEN bw > 0 THEN {_round_div('hc * wg * 10000', 'big_wg')}
              WHEN cc > 0 THEN {_round_div('hc * 10000', 'cc')}
              ELSE 0 END AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS share_raw
  FROM j
)
SELECT shipment_no, max(w) AS cft_weight_kg,
       CAST(round(sum(CAST(share_raw AS DECIMAL(24,6))), 2) AS DECIMAL(18,2)) AS allocated_linehaul_cost_cft
FROM s WHERE shipment_no IS NOT NULL GROUP BY shipment_no
"""
