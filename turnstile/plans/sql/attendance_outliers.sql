WITH g AS (SELECT * FROM current_eligible_games WHERE home_team IS NOT NULL),
s AS (SELECT home_team, avg(attendance) AS team_mean, stddev_pop(attendance) AS team_std FROM g GROUP BY home_team)
SELECT game_id, home_team, game_date, attendance, team_mean, team_std, (attendance - team_mean) / team_std AS z
FROM g JOIN s USING (home_team)
WHERE team_std > 0 AND abs(attendance - team_mean) > 3 * team_std
