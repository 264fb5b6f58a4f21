-- Clean articles fetched more than 30 days after publication.
SELECT id, media_name, published_at, fetched_at,
       CAST(floor((epoch_us(fetched_at) - epoch_us(published_at)) / 86400000000.0) AS INTEGER) AS delay_days
FROM clean_media WHERE fetched_at > published_at + INTERVAL 30 DAY
