-- media_overlay_by_outlet
WITH bounds AS (SELECT min(year) AS lo, max(year) AS hi FROM clean_games),
att AS (SELECT month, avg(attendance) AS avg_attendance FROM eligible_games GROUP BY month),
outlets AS (
    SELECT month, media_name, count(*) AS mentions FROM clean_media, bounds WHERE year(published_at) BETWEEN lo AND hi GROUP BY ALL
)
SELECT month, media_name, avg_attendance, mentions, CAST(sum(mentions) OVER w AS BIGINT) AS month_mentions, mentions / sum(mentions) OVER w AS share
FROM att FULL JOIN outlets USING (month) WINDOW w AS (PARTITION BY month)
