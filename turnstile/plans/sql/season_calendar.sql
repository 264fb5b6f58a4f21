SELECT year, game_type, min(game_date) AS first_date, max(game_date) AS last_date,
       CAST(count(DISTINCT game_date) AS BIGINT) AS game_days, CAST(count(DISTINCT game_id) AS BIGINT) AS games
FROM eligible_games GROUP BY year, game_type
