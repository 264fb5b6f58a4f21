WITH sides AS (
    SELECT home_team AS team, TRUE AS home, attendance FROM eligible_games WHERE home_team IS NOT NULL
    UNION ALL
    SELECT away_team, FALSE, attendance FROM eligible_games WHERE away_team IS NOT NULL
)
SELECT team, CAST(count(*) FILTER (WHERE home) AS BIGINT) AS home_games, avg(attendance) FILTER (WHERE home) AS home_avg,
       CAST(count(*) FILTER (WHERE NOT home) AS BIGINT) AS away_games, avg(attendance) FILTER (WHERE NOT home) AS away_avg
FROM sides GROUP BY team
