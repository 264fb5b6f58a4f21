-- Mean attendance per month of the year over all eligible games.
SELECT CAST(month(game_date) AS INTEGER) AS month_index, strftime(min(game_date), '%b') AS month_name,
       avg(attendance) AS avg_attendance
FROM eligible_games GROUP BY 1
