-- Per arena and year: games, mean attendance, the arena's record crowd and their ratio.
WITH y AS (SELECT arena, year, CAST(count(*) AS BIGINT) AS games, avg(attendance) AS avg_attendance,
                  max(attendance) AS m
           FROM eligible_games WHERE arena IS NOT NULL GROUP BY arena, year),
r AS (SELECT arena, max(m) AS record_attendance FROM y GROUP BY arena)
SELECT y.arena, y.year, y.games, y.avg_attendance, r.record_attendance,
       CASE WHEN r.record_attendance > 0 THEN y.avg_attendance / r.record_attendance END AS utilisation
FROM y JOIN r USING (arena)
