SELECT home_team,
    avg(attendance) FILTER (WHERE month(game_date) = 1) AS jan, avg(attendance) FILTER (WHERE month(game_date) = 2) AS feb,
    avg(attendance) FILTER (WHERE month(game_date) = 3) AS mar, avg(attendance) FILTER (WHERE month(game_date) = 4) AS apr,
    avg(attendance) FILTER (WHERE month(game_date) = 5) AS may, avg(attendance) FILTER (WHERE month(game_date) = 6) AS jun,
    avg(attendance) FILTER (WHERE month(game_date) = 7) AS jul, avg(attendance) FILTER (WHERE month(game_date) = 8) AS aug,
    avg(attendance) FILTER (WHERE month(game_date) = 9) AS sep, avg(attendance) FILTER (WHERE month(game_date) = 10) AS oct,
    avg(attendance) FILTER (WHERE month(game_date) = 11) AS nov, avg(attendance) FILTER (WHERE month(game_date) = 12) AS dec
FROM eligible_games WHERE home_team IS NOT NULL GROUP BY home_team
