-- pregame_coverage
WITH games AS (SELECT * FROM current_eligible_games WHERE home_team IS NOT NULL),
named AS (
    SELECT t.team, m.published_at::DATE AS day, count(*) AS n
    FROM current_articles m JOIN (SELECT DISTINCT home_team AS team FROM games) t ON contains(lower(m.title), lower(t.team))
    GROUP BY ALL
)
SELECT g.game_id, g.game_date, g.home_team, g.attendance, CAST(coalesce(sum(n.n), 0) AS BIGINT) AS mentions
FROM games g LEFT JOIN named n ON n.team = g.home_team AND n.day BETWEEN g.game_date - 7 AND g.game_date - 1
GROUP BY ALL
