SELECT game_id, CAST(count(*) AS BIGINT) AS deliveries, CAST(count(DISTINCT ingested_at) AS BIGINT) AS distinct_versions,
       CAST(count(DISTINCT attendance) AS BIGINT) AS distinct_attendance,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM game_attendance GROUP BY game_id HAVING count(*) >= 2
