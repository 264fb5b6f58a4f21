-- Monthly mean attendance (eligible games, no other filter) beside monthly mean
-- league search interest clipped to the clean games' year range.
WITH bounds AS (SELECT min(year) AS lo, max(year) AS hi FROM clean_games),
att AS (SELECT month, avg(attendance) AS avg_attendance FROM eligible_games GROUP BY month),
sig AS (
    SELECT period AS month, avg(interest) AS avg_interest
    FROM clean_trends, bounds
    WHERE term = 'pro hoops league' AND year(period) BETWEEN lo AND hi
    GROUP BY period
)
SELECT coalesce(att.month, sig.month) AS month, avg_attendance, avg_interest
FROM att FULL OUTER JOIN sig ON att.month = sig.month
