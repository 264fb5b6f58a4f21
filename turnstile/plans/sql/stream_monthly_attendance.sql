SELECT month, CAST(count(*) AS BIGINT) AS games, avg(attendance) AS avg_attendance FROM clean_games GROUP BY month
