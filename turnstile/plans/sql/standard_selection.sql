-- The standard selection: eligible games of 2008-2018, regular season and playoffs.
SELECT * FROM eligible_games
WHERE year BETWEEN 2008 AND 2018 AND game_type IN ('Regular Season', 'Playoffs')
