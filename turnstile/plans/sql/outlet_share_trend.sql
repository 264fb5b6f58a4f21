-- Each outlet's share of the year's clean articles.
WITH c AS (SELECT CAST(year(published_at) AS INTEGER) AS year, media_name, count(*) AS articles
           FROM clean_media GROUP BY 1, 2),
t AS (SELECT year, sum(articles) AS year_articles FROM c GROUP BY year)
SELECT c.year, c.media_name, CAST(c.articles AS BIGINT) AS articles, CAST(t.year_articles AS BIGINT) AS year_articles,
       c.articles / t.year_articles AS share
FROM c JOIN t USING (year) WHERE c.media_name IS NOT NULL
