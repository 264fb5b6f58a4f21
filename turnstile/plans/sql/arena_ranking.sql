SELECT arena, games, avg_attendance, max_attendance,
       CAST(row_number() OVER (ORDER BY avg_attendance DESC, arena COLLATE "binary") AS INTEGER) AS arena_rank
FROM (SELECT arena, CAST(count(*) AS BIGINT) AS games, avg(attendance) AS avg_attendance, max(attendance) AS max_attendance
      FROM eligible_games WHERE arena IS NOT NULL GROUP BY arena)
