SELECT year, home_team, games, avg_attendance,
       CAST(row_number() OVER (PARTITION BY year ORDER BY avg_attendance DESC, home_team COLLATE "binary") AS INTEGER) AS year_rank
FROM (SELECT year, home_team, CAST(count(*) AS BIGINT) AS games, avg(attendance) AS avg_attendance
      FROM eligible_games WHERE home_team IS NOT NULL GROUP BY year, home_team)
