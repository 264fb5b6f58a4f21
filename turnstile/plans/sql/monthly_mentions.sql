SELECT month, CAST(count(*) AS BIGINT) AS total_mentions, CAST(count(DISTINCT media_name) AS BIGINT) AS outlets
FROM clean_media GROUP BY month
