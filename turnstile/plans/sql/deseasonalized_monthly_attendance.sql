WITH m AS (SELECT month, avg(attendance) AS avg_attendance FROM eligible_games GROUP BY month),
s AS (SELECT month(game_date) AS mi, avg(attendance) AS seasonal_avg FROM eligible_games GROUP BY 1)
SELECT m.month, m.avg_attendance, s.seasonal_avg, m.avg_attendance - s.seasonal_avg AS deviation,
       CASE WHEN s.seasonal_avg <> 0 THEN m.avg_attendance / s.seasonal_avg END AS ratio
FROM m JOIN s ON s.mi = month(m.month)
