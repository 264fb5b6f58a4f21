-- Games whose first and latest clean delivery differ in attendance.
SELECT * FROM (
    SELECT game_id, CAST(count(*) AS BIGINT) AS deliveries,
           arg_min(attendance, ingested_at) AS first_attendance,
           arg_max(attendance, ingested_at) AS latest_attendance,
           arg_max(attendance, ingested_at) - arg_min(attendance, ingested_at) AS change,
           min(ingested_at) AS first_ingested, max(ingested_at) AS latest_ingested
    FROM clean_games GROUP BY game_id
) WHERE first_attendance <> latest_attendance
