-- syndicated_stories
WITH ran AS (
    SELECT regexp_replace(trim(regexp_replace(lower(title), '\s+', ' ', 'g')), ' ?\(updated\)$', '') AS headline,
           id, published_at, media_name, lower(trim(media_name)) AS outlet
    FROM current_articles WHERE title IS NOT NULL
),
opened AS (
    SELECT *, coalesce(published_at > lag(published_at) OVER w + INTERVAL 48 HOUR, true) AS opens
    FROM ran WHERE headline <> '' WINDOW w AS (PARTITION BY headline ORDER BY published_at, id)
),
told AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY headline ORDER BY published_at, id) AS story FROM opened
)
SELECT headline, min(published_at) AS first_published, max(published_at) AS last_published, count(*) AS articles,
       count(DISTINCT outlet) AS outlets,
       first(media_name ORDER BY published_at, id) FILTER (WHERE media_name IS NOT NULL) AS first_outlet
FROM told GROUP BY headline, story HAVING count(DISTINCT outlet) >= 2
