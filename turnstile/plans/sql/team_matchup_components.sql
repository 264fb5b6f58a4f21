-- Connected components of teams linked by games, by recursive reachability.
WITH RECURSIVE edges AS (
    SELECT home_team AS a, away_team AS b FROM eligible_games WHERE home_team IS NOT NULL AND away_team IS NOT NULL
    UNION SELECT away_team, home_team FROM eligible_games WHERE home_team IS NOT NULL AND away_team IS NOT NULL
),
teams AS (
    SELECT home_team AS team FROM eligible_games WHERE home_team IS NOT NULL
    UNION SELECT away_team FROM eligible_games WHERE away_team IS NOT NULL
),
reach(team, other) AS (
    SELECT team, team FROM teams
    UNION SELECT r.team, e.b FROM reach r JOIN edges e ON e.a = r.other
),
comp AS (SELECT team, min(other COLLATE "binary") AS component FROM reach GROUP BY team)
SELECT team, component, CAST(count(*) OVER (PARTITION BY component) AS BIGINT) AS component_size FROM comp
