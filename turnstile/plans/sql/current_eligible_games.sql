-- Current games (latest delivery per game) without the all-star sides.
SELECT * FROM current_games
WHERE coalesce(home_team NOT IN ('Team Aurora', 'Team Borealis'), TRUE)
  AND coalesce(away_team NOT IN ('Team Aurora', 'Team Borealis'), TRUE)
