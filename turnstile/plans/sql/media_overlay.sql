-- Monthly mean attendance beside the monthly article count (years clipped to the games' range).
WITH bounds AS (SELECT min(year) AS lo, max(year) AS hi FROM clean_games),
att AS (SELECT month, avg(attendance) AS avg_attendance FROM eligible_games GROUP BY month),
sig AS (
    SELECT month, CAST(count(*) AS BIGINT) AS total_mentions
    FROM clean_media, bounds WHERE year(published_at) BETWEEN lo AND hi GROUP BY month
)
SELECT coalesce(att.month, sig.month) AS month, avg_attendance, total_mentions
FROM att FULL OUTER JOIN sig ON att.month = sig.month
