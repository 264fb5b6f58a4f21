SELECT id, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT title) AS BIGINT) AS distinct_titles,
       CAST(count(DISTINCT fetched_at) AS BIGINT) AS distinct_fetches,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM media_articles GROUP BY id HAVING count(*) >= 2
