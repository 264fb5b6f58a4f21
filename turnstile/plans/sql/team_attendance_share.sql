WITH t AS (SELECT year, home_team, sum(attendance) AS team_attendance FROM eligible_games GROUP BY year, home_team),
y AS (SELECT year, sum(attendance) AS year_attendance FROM eligible_games GROUP BY year)
SELECT t.year, t.home_team, t.team_attendance, y.year_attendance,
       CASE WHEN y.year_attendance <> 0 THEN t.team_attendance / y.year_attendance END AS share
FROM t JOIN y USING (year) WHERE t.home_team IS NOT NULL
