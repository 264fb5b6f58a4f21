SELECT game_date, avg(attendance) AS avg_attendance FROM standard_selection GROUP BY game_date
