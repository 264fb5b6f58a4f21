-- The search overlay with the attendance side limited to the standard selection.
WITH att AS (
    SELECT month, avg(attendance) AS avg_attendance FROM standard_selection GROUP BY month
),
sig AS (
    SELECT period AS month, avg(interest) AS avg_interest
    FROM clean_trends
    WHERE term = 'pro hoops league' AND year(period) BETWEEN 2008 AND 2018
    GROUP BY period
)
SELECT coalesce(att.month, sig.month) AS month, avg_attendance, avg_interest
FROM att FULL OUTER JOIN sig ON att.month = sig.month
