SELECT CAST(published_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS articles,
       CAST(count(DISTINCT id) AS BIGINT) AS distinct_ids, CAST(count(DISTINCT media_name) AS BIGINT) AS outlets
FROM clean_media GROUP BY 1
