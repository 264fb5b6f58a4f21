-- current_articles
-- One clean row per article id from its latest fetch; absent when that fetch has no usable time.
SELECT c.* FROM clean_media c
JOIN (SELECT id, max(fetched_at) AS fetched_at FROM media_articles GROUP BY id) l USING (id, fetched_at)
QUALIFY row_number() OVER (PARTITION BY c.id) = 1
