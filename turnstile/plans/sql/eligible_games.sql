-- Clean games without the all-star exhibition sides (a NULL team is not excluded).
SELECT * FROM clean_games
WHERE coalesce(home_team NOT IN ('Team Aurora', 'Team Borealis'), TRUE)
  AND coalesce(away_team NOT IN ('Team Aurora', 'Team Borealis'), TRUE)
