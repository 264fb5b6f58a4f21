SELECT game_id, home_team, game_date, attendance,
       avg(attendance) OVER w AS rolling_avg, CAST(count(*) OVER w AS INTEGER) AS window_games
FROM current_eligible_games WHERE home_team IS NOT NULL
WINDOW w AS (PARTITION BY home_team ORDER BY game_date, game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
