SELECT * FROM clean_games
