SELECT month, avg(attendance) AS avg_attendance FROM standard_selection GROUP BY month
