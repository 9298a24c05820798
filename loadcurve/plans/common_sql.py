"""SQL fragments shared by the reference statements of the jobs.

They restate the job definitions in plain SQL and in a different shape from
the DataFrame code (an anti self-join for precedence instead of an
aggregate), so the two cannot share a bug.
"""

# The resolved series: distinct rows of the two known tracks, a daily row
# surviving only where no monthly row has the same area and period.
RESOLVED_CTE = """
d0 AS (SELECT DISTINCT * FROM demand_store WHERE source IN ('monthly', 'daily')),
r AS (
  SELECT d.* FROM d0 d
  WHERE NOT (d.source = 'daily' AND EXISTS (
    SELECT 1 FROM d0 m WHERE m.source = 'monthly' AND m.area_id = d.area_id AND m.ts = d.ts))
)
"""

# Distinct weather rows, one per area and hour.
WEATHER_CTE = """
w AS (SELECT DISTINCT * FROM weather_store)
"""

# Half-hour demand paired with its hour's temperature, both non-null.
PAIRS_CTE = """
pairs AS (
  SELECT r.area_id, r.ts, r.demand_mw, w.temperature_c
  FROM r JOIN w ON w.area_id = r.area_id AND w.ts = date_trunc('hour', r.ts)
  WHERE r.demand_mw IS NOT NULL AND w.temperature_c IS NOT NULL
)
"""

# Hourly mean demand paired with that hour's temperature, both non-null.
HOURLY_PAIRS_CTE = """
hm AS (
  SELECT area_id, date_trunc('hour', ts) AS hour_ts, avg(demand_mw) AS demand_mw
  FROM r GROUP BY 1, 2
),
hpairs AS (
  SELECT hm.area_id, hm.hour_ts, hm.demand_mw, w.temperature_c
  FROM hm JOIN w ON w.area_id = hm.area_id AND w.ts = hm.hour_ts
  WHERE hm.demand_mw IS NOT NULL AND w.temperature_c IS NOT NULL
)
"""


def pearson_sql(x: str, y: str) -> str:
    """Pearson r in SQL, NULL when either deviation is 0."""
    return (
        f"CASE WHEN stddev_pop({x}) = 0 OR stddev_pop({y}) = 0 THEN NULL "
        f"ELSE covar_pop({x}, {y}) / (stddev_pop({x}) * stddev_pop({y})) END"
    )
