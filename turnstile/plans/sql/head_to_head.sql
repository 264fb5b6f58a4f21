SELECT least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b,
       CAST(count(*) AS BIGINT) AS games,
       CAST(count(*) FILTER (WHERE home_team = least(home_team, away_team)) AS BIGINT) AS a_home_games,
       avg(attendance) AS avg_attendance
FROM current_eligible_games WHERE home_team IS NOT NULL AND away_team IS NOT NULL GROUP BY 1, 2
