-- The media overlay with the attendance side limited to the standard selection.
WITH att AS (SELECT month, avg(attendance) AS avg_attendance FROM standard_selection GROUP BY month),
sig AS (
    SELECT month, CAST(count(*) AS BIGINT) AS total_mentions
    FROM clean_media WHERE year(published_at) BETWEEN 2008 AND 2018 GROUP BY month
)
SELECT coalesce(att.month, sig.month) AS month, avg_attendance, total_mentions
FROM att FULL OUTER JOIN sig ON att.month = sig.month
