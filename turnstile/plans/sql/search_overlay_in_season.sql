-- The search overlay with November-April removed from both sides.
WITH bounds AS (SELECT min(year) AS lo, max(year) AS hi FROM clean_games),
att AS (
    SELECT month, avg(attendance) AS avg_attendance FROM eligible_games, bounds
    WHERE month(game_date) NOT IN (11, 12, 1, 2, 3, 4) AND year BETWEEN lo AND hi
    GROUP BY month
),
sig AS (
    SELECT period AS month, avg(interest) AS avg_interest
    FROM clean_trends, bounds
    WHERE term = 'pro hoops league' AND year(period) BETWEEN lo AND hi
      AND month(period) NOT IN (11, 12, 1, 2, 3, 4)
    GROUP BY period
)
SELECT coalesce(att.month, sig.month) AS month, avg_attendance, avg_interest
FROM att FULL OUTER JOIN sig ON att.month = sig.month
