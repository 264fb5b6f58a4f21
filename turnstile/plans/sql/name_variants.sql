-- name_variants
WITH cells AS (
    SELECT 'game_type' AS dimension, game_type AS spelling FROM clean_games
    UNION ALL SELECT 'team', home_team FROM clean_games UNION ALL SELECT 'team', away_team FROM clean_games
    UNION ALL SELECT 'city', city FROM clean_games UNION ALL SELECT 'state', state FROM clean_games
    UNION ALL SELECT 'arena', arena FROM clean_games UNION ALL SELECT 'outlet', media_name FROM clean_media
),
counted AS (
    SELECT dimension, spelling, count(*) AS occurrences, trim(regexp_replace(lower(spelling), '\s+', ' ', 'g')) AS name
    FROM cells WHERE spelling IS NOT NULL GROUP BY dimension, spelling
)
SELECT dimension, spelling, occurrences, first_value(spelling) OVER (PARTITION BY dimension, name ORDER BY occurrences DESC, spelling) AS usual_spelling
FROM counted QUALIFY count(*) OVER (PARTITION BY dimension, name) >= 2
