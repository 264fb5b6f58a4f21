SELECT * FROM current_games
