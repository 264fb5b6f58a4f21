-- Nearest-rank percentiles: smallest value with at least q * games rows at or below it.
WITH r AS (
    SELECT year, attendance, count(*) OVER (PARTITION BY year) AS games,
           count(*) OVER (PARTITION BY year ORDER BY attendance RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
    FROM eligible_games
)
SELECT year, CAST(max(games) AS BIGINT) AS games,
       min(attendance) FILTER (WHERE cum >= 0.5 * games) AS p50,
       min(attendance) FILTER (WHERE cum >= 0.9 * games) AS p90
FROM r GROUP BY year
