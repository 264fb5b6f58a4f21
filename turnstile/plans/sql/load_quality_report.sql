-- Rows kept and rejected per reason, per raw table, with shares.
WITH r AS (
    SELECT 'game_attendance' AS table_name,
        CASE WHEN attendance_num IS NULL THEN 'attendance' WHEN year_num IS NULL THEN 'year'
             WHEN m IS NULL THEN 'month' WHEN day_num IS NULL THEN 'day'
             WHEN game_date IS NULL THEN 'date' ELSE 'ok' END AS reason
    FROM game_parts
    UNION ALL
    SELECT 'media_articles', CASE WHEN published_at IS NULL THEN 'publish_date' ELSE 'ok' END FROM media_parts
    UNION ALL
    SELECT 'search_interest', CASE WHEN period IS NULL THEN 'month' WHEN interest IS NULL THEN 'value' ELSE 'ok' END
    FROM trend_parts
)
SELECT table_name, reason, CAST(count(*) AS BIGINT) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share
FROM r GROUP BY table_name, reason
