-- Distinct non-NULL values of the team and venue dimensions.
SELECT DISTINCT dimension, value FROM (
    SELECT 'home_team' AS dimension, home_team AS value FROM clean_games
    UNION ALL SELECT 'away_team', away_team FROM clean_games
    UNION ALL SELECT 'city', city FROM clean_games
    UNION ALL SELECT 'state', state FROM clean_games
    UNION ALL SELECT 'arena', arena FROM clean_games
) WHERE value IS NOT NULL
