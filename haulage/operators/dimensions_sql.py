"""Reference SQL (DuckDB dialect) stating what the dimension operators return.

Used by the test suite as an independent statement of each result.
"""

PINCODE_KEY = "trim(substr({c}, 1, 20), ' ')"

BRANCH_PER_PINCODE = f"""
WITH b AS (
  SELECT id, branch_name, {PINCODE_KEY.format(c='pincode')} AS branch_pincode
  FROM dim_branch WHERE pincode IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY branch_pincode ORDER BY id) AS rn
  FROM b WHERE branch_pincode NOT IN ('', '0')
)
SELECT branch_pincode, id AS branch_id, branch_name FROM r WHERE rn = 1
"""

PINCODE_GEOGRAPHY = f"""
SELECT {PINCODE_KEY.format(c='pincode')} AS pincode,
       max(zone_name) AS zone_name, max(zone_id) AS zone_id, max(state) AS state,
       max(city_name) AS city_name, max(pickup_branch_id) AS pickup_branch_id,
       max(delivery_branch_id) AS delivery_branch_id, max(surface_oda_id) AS surface_oda_id
FROM dim_pincode GROUP BY 1
"""

CUSTOMER_MASTER = """
SELECT customer_id, max(customer_name) AS customer_name,
       max(coalesce(CASE WHEN regexp_full_match(trim(credit_days, ' '), '[+-]?[0-9]+')
                         THEN TRY_CAST(trim(credit_days, ' ') AS INTEGER) END, 0)) AS credit_days
FROM dim_customer GROUP BY customer_id
"""
