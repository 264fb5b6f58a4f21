-- Attendance of month m against league interest of month m + lag, lag -3..3.
WITH bounds AS (SELECT min(year) AS lo, max(year) AS hi FROM clean_games),
att AS (SELECT month, avg(attendance) AS x FROM eligible_games GROUP BY month),
sig AS (SELECT period AS month, avg(interest) AS y FROM clean_trends, bounds
        WHERE term = 'pro hoops league' AND year(period) BETWEEN lo AND hi GROUP BY period),
lags AS (SELECT CAST(range AS INTEGER) AS lag FROM range(-3, 4)),
pairs AS (
    SELECT lags.lag, att.x, sig.y FROM lags CROSS JOIN att
    JOIN sig ON sig.month = CAST(att.month + to_months(lags.lag) AS DATE)
)
SELECT lags.lag, CAST(count(p.x) AS BIGINT) AS pairs,
       CASE WHEN count(p.x) >= 2 AND var_pop(p.x) > 0 AND var_pop(p.y) > 0 THEN corr(p.x, p.y) END AS correlation
FROM lags LEFT JOIN pairs p ON p.lag = lags.lag
GROUP BY lags.lag
