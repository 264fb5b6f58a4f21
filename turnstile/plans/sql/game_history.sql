-- game_history
-- Runs of deliveries that leave a game in the same state; a delivery that fails cleaning is a state without a row.
WITH deliveries AS (
    SELECT DISTINCT r.game_id, r.ingested_at, c.game_id IS NOT NULL AS present,
           [c.year::VARCHAR, c.game_date::VARCHAR, c.game_type, c.home_team, c.away_team, c.city, c.state, c.arena, c.attendance::VARCHAR] AS state
    FROM (SELECT DISTINCT game_id, ingested_at FROM game_attendance) r
    LEFT JOIN clean_games c ON r.game_id = c.game_id AND r.ingested_at = c.ingested_at
),
marked AS (
    SELECT *, row_number() OVER w = 1 OR present IS DISTINCT FROM lag(present) OVER w OR state IS DISTINCT FROM lag(state) OVER w AS opens
    FROM deliveries WINDOW w AS (PARTITION BY game_id ORDER BY ingested_at)
),
spans AS (
    SELECT game_id, ingested_at AS valid_from, present, lead(ingested_at) OVER (PARTITION BY game_id ORDER BY ingested_at) AS valid_to
    FROM marked WHERE opens
)
SELECT DISTINCT c.* EXCLUDE (ingested_at), s.valid_from, s.valid_to
FROM spans s JOIN clean_games c ON s.game_id = c.game_id AND s.valid_from = c.ingested_at WHERE s.present
