WITH c AS (SELECT month, media_name, count(*) AS n FROM clean_media GROUP BY month, media_name),
t AS (SELECT month, CAST(sum(n) AS BIGINT) AS total_articles FROM c GROUP BY month),
b AS (SELECT month, media_name, n FROM c WHERE media_name IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY month ORDER BY n DESC, media_name COLLATE "binary") = 1)
SELECT t.month, t.total_articles, b.media_name AS top_outlet, CAST(coalesce(b.n, 0) AS BIGINT) AS top_articles,
       b.n / t.total_articles AS top_share
FROM t LEFT JOIN b USING (month)
