SELECT media_name, articles, first_published, last_published,
       CAST(row_number() OVER (ORDER BY articles DESC, media_name COLLATE "binary") AS INTEGER) AS outlet_rank
FROM (SELECT media_name, CAST(count(*) AS BIGINT) AS articles, min(published_at) AS first_published,
             max(published_at) AS last_published
      FROM clean_media WHERE media_name IS NOT NULL GROUP BY media_name)
