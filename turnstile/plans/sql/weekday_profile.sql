-- Mean attendance per weekday, Monday = 0, always seven rows.
SELECT CAST(d.i AS INTEGER) AS day_index,
       ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][d.i + 1] AS day_of_week,
       a.avg_attendance
FROM range(7) AS d(i)
LEFT JOIN (SELECT isodow(game_date) - 1 AS i, avg(attendance) AS avg_attendance
           FROM standard_selection GROUP BY 1) a ON a.i = d.i
