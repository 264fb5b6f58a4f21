-- One clean row per game from its latest delivery; absent when that delivery fails cleaning.
SELECT c.* FROM clean_games c
JOIN (SELECT game_id, max(ingested_at) AS ingested_at FROM game_attendance GROUP BY game_id) l
  USING (game_id, ingested_at)
QUALIFY row_number() OVER (PARTITION BY c.game_id) = 1
