-- Clean articles: a valid publication time, one mention each.
SELECT id, published_at, title, media_name, url, 1 AS mentions,
       CAST(date_trunc('month', published_at) AS DATE) AS month, fetched_at
FROM media_parts
WHERE published_at IS NOT NULL
