-- Mean attendance per month of the year over the standard selection without November-April.
SELECT CAST(month(game_date) AS INTEGER) AS month_index, strftime(min(game_date), '%b') AS month_name,
       avg(attendance) AS avg_attendance
FROM standard_selection WHERE month(game_date) NOT IN (11, 12, 1, 2, 3, 4) GROUP BY 1
