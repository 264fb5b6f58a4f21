-- Raw article rows with the parsed publication time (NULL when unusable; any offset ignored).
SELECT *,
    CASE WHEN regexp_full_match(publish_date, '\s*[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?(?:Z|[+-][0-9]{2}:[0-9]{2})?)?\s*')
              AND NOT starts_with(trim(publish_date), '0000')
         THEN TRY_CAST(
            regexp_extract(publish_date, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) || ' ' ||
            coalesce(NULLIF(regexp_extract(publish_date, '[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)', 1), ''), '00:00:00')
            AS TIMESTAMP)
    END AS published_at
FROM media_articles
