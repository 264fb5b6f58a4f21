SELECT year, game_type, CAST(count(*) AS BIGINT) AS games, avg(attendance) AS avg_attendance
FROM eligible_games GROUP BY year, game_type
