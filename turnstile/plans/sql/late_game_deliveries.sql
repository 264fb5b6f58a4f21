-- Clean deliveries more than 30 days after the game day's midnight.
SELECT game_id, game_date, ingested_at,
       CAST(floor(epoch_us(ingested_at - CAST(game_date AS TIMESTAMP)) / 86400000000.0) AS INTEGER) AS delay_days
FROM clean_games WHERE ingested_at > CAST(game_date AS TIMESTAMP) + INTERVAL 30 DAY
