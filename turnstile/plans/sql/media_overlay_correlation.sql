-- Pearson correlation of monthly attendance and monthly article count over months with both.
WITH bounds AS (SELECT min(year) AS lo, max(year) AS hi FROM clean_games),
att AS (SELECT month, avg(attendance) AS x FROM eligible_games GROUP BY month),
sig AS (SELECT month, CAST(count(*) AS DOUBLE) AS y FROM clean_media, bounds
        WHERE year(published_at) BETWEEN lo AND hi GROUP BY month)
SELECT CAST(count(*) AS BIGINT) AS months,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM att JOIN sig USING (month)
