-- Raw article rows without a usable publication time.
SELECT id, publish_date, title, media_name, url, fetched_at, 'publish_date' AS reason
FROM media_parts WHERE published_at IS NULL
