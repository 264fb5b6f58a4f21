SELECT year, avg(attendance) AS avg_attendance FROM standard_selection GROUP BY year
