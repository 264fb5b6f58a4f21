WITH g AS (SELECT home_team AS team, year, count(*) AS home_games, avg(attendance) AS avg_attendance
           FROM eligible_games WHERE home_team IS NOT NULL GROUP BY 1, 2),
m AS (SELECT team, CAST(year(month) AS INTEGER) AS year, count(*) AS mentions FROM team_headline_matches GROUP BY 1, 2)
SELECT coalesce(g.team, m.team) AS team, coalesce(g.year, m.year) AS year,
       CAST(coalesce(g.home_games, 0) AS BIGINT) AS home_games, g.avg_attendance,
       CAST(coalesce(m.mentions, 0) AS BIGINT) AS mentions
FROM g FULL OUTER JOIN m ON g.team = m.team AND g.year = m.year
