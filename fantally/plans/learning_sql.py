"""DuckDB reference queries for the plans in ``learning`` that have a unique correct result."""

from fantally.plans.shared_sql import POSTS

TEAM_MENTION_FORECAST = f"""
WITH {POSTS},
landing AS (SELECT file_id, date_trunc('hour', landed_at) AS hour_start FROM listed),
counted AS (
    SELECT team, hour_start, count(*) AS n FROM mention JOIN landing USING (file_id) GROUP BY ALL),
clock AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM landing),
series AS (
    SELECT team, hour_start, coalesce(n, 0) AS y,
           lag(coalesce(n, 0)) OVER (PARTITION BY team ORDER BY hour_start) AS x
    FROM (SELECT DISTINCT team FROM counted) CROSS JOIN clock
    LEFT JOIN counted USING (team, hour_start)),
fitted AS (
    SELECT team, arg_max(y, hour_start) AS latest,
           if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
           if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope
    FROM series GROUP BY team)
SELECT team, intercept, slope,
       if(slope IS NULL, NULL, greatest(intercept + slope * latest, 0)) AS forecast
FROM fitted"""
