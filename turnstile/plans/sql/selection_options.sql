-- selection_options
WITH games AS (
    SELECT g.*, coalesce(home_team, '') NOT IN ('Team Aurora', 'Team Borealis') AND coalesce(away_team, '') NOT IN ('Team Aurora', 'Team Borealis') AS eligible,
           year BETWEEN 2008 AND 2018 AS y, coalesce(game_type IN ('Regular Season', 'Playoffs'), false) AS t,
           coalesce(state IN ('AV', 'BK', 'CQ', 'DX'), false) AS s
    FROM clean_games g
)
SELECT 'year' AS selector, year::VARCHAR AS value, count(*) FILTER (WHERE eligible AND t AND s) AS games FROM games GROUP BY ALL
UNION ALL SELECT 'game_type', game_type, count(*) FILTER (WHERE eligible AND y AND s) FROM games GROUP BY ALL
UNION ALL SELECT 'state', state, count(*) FILTER (WHERE eligible AND y AND t) FROM games WHERE state IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'home_team', home_team, count(*) FILTER (WHERE eligible AND y AND t AND s) FROM games WHERE home_team IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'away_team', away_team, count(*) FILTER (WHERE eligible AND y AND t AND s) FROM games WHERE away_team IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'city', city, count(*) FILTER (WHERE eligible AND y AND t AND s) FROM games WHERE city IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'arena', arena, count(*) FILTER (WHERE eligible AND y AND t AND s) FROM games WHERE arena IS NOT NULL GROUP BY ALL
