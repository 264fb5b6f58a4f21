-- Eligible games outside November-April.
SELECT * FROM eligible_games WHERE month(game_date) NOT IN (11, 12, 1, 2, 3, 4)
