"""Reference SQL (DuckDB dialect) for the use of the fleet."""

VEHICLE_WORK_SPELLS = """
WITH t AS (SELECT fyear, trip_id, vehicle_number_id, departure_time FROM fct_linehaul_trips
           GROUP BY ALL),
s AS (SELECT vehicle_number_id, departure_time AS began, 1 AS trip FROM t
      UNION ALL SELECT vehicle_number_id, started_on, 0 FROM fct_local_runs),
g AS (SELECT *, epoch(began - lag(began) OVER (PARTITION BY vehicle_number_id ORDER BY began)) > 120 * 3600 AS opens
      FROM s WHERE vehicle_number_id IS NOT NULL AND began <= TIMESTAMP '2025-01-10'),
n AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY vehicle_number_id ORDER BY began) AS spell FROM g),
p AS (SELECT vehicle_number_id, spell, min(began) AS spell_start, max(began) AS last_start,
             CAST(sum(trip) AS BIGINT) AS trips, CAST(sum(1 - trip) AS BIGINT) AS local_runs
      FROM n GROUP BY vehicle_number_id, spell)
SELECT p.vehicle_number_id, v.vehicle_no, spell_start, last_start, trips, local_runs,
       epoch(coalesce(lead(spell_start) OVER (PARTITION BY p.vehicle_number_id ORDER BY spell), TIMESTAMP '2025-01-10')
             - last_start) / 3600 AS idle_hours
FROM p LEFT JOIN dim_vehicle v ON v.id = p.vehicle_number_id
"""
