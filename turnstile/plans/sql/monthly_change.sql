WITH m AS (SELECT month, avg(attendance) AS avg_attendance FROM eligible_games GROUP BY month)
SELECT c.month, c.avg_attendance, pm.avg_attendance AS prev_month_avg, py.avg_attendance AS prev_year_avg
FROM m c
LEFT JOIN m pm ON pm.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
LEFT JOIN m py ON py.month = CAST(c.month - INTERVAL 12 MONTH AS DATE)
