SELECT 0 AS level, year, game_type, CAST(count(*) AS BIGINT) AS games, sum(attendance) AS total_attendance,
       sum(attendance) / count(*) AS avg_attendance
FROM eligible_games GROUP BY year, game_type
UNION ALL
SELECT 1, year, NULL, CAST(count(*) AS BIGINT), sum(attendance), sum(attendance) / count(*)
FROM eligible_games GROUP BY year
UNION ALL
SELECT 2, NULL, NULL, CAST(count(*) AS BIGINT), sum(attendance), sum(attendance) / count(*) FROM eligible_games
