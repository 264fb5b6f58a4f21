SELECT game_type, CAST(isodow(game_date) - 1 AS INTEGER) AS day_index, CAST(count(*) AS BIGINT) AS games,
       avg(attendance) AS avg_attendance
FROM eligible_games GROUP BY 1, 2
