SELECT month, media_name, CAST(count(*) AS BIGINT) AS mentions FROM clean_media GROUP BY month, media_name
