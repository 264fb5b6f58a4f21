-- Home teams by mean attendance; ties by name in binary order.
SELECT home_team, avg_attendance,
       CAST(row_number() OVER (ORDER BY avg_attendance DESC, home_team COLLATE "binary" ASC) AS INTEGER) AS team_rank
FROM (SELECT home_team, avg(attendance) AS avg_attendance FROM standard_selection
      WHERE home_team IS NOT NULL GROUP BY home_team)
