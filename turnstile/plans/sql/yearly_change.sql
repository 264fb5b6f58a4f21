WITH y AS (SELECT year, avg(attendance) AS avg_attendance FROM eligible_games GROUP BY year)
SELECT c.year, c.avg_attendance, p.avg_attendance AS prev_avg,
       CASE WHEN p.avg_attendance <> 0 THEN 100 * (c.avg_attendance - p.avg_attendance) / p.avg_attendance END AS change_pct
FROM y c LEFT JOIN y p ON p.year = c.year - 1
