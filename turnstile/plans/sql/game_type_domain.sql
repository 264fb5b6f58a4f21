-- Each game type as written (NULL included) and the first date it appears.
SELECT game_type, min(game_date) AS first_date FROM clean_games GROUP BY game_type
