-- Per game month: eligible games as first delivered beside the current view.
WITH firsts AS (
    SELECT c.* FROM clean_games c
    JOIN (SELECT game_id, min(ingested_at) AS ingested_at FROM game_attendance GROUP BY game_id) f
      USING (game_id, ingested_at)
    QUALIFY row_number() OVER (PARTITION BY c.game_id) = 1
),
a AS (SELECT month, count(*) AS n, avg(attendance) AS m FROM firsts
      WHERE coalesce(home_team NOT IN ('Team Aurora', 'Team Borealis'), TRUE)
        AND coalesce(away_team NOT IN ('Team Aurora', 'Team Borealis'), TRUE)
      GROUP BY month),
b AS (SELECT month, count(*) AS n, avg(attendance) AS m FROM current_eligible_games GROUP BY month)
SELECT coalesce(a.month, b.month) AS month, CAST(coalesce(a.n, 0) AS BIGINT) AS first_games, a.m AS first_avg,
       CAST(coalesce(b.n, 0) AS BIGINT) AS current_games, b.m AS current_avg, b.m - a.m AS change
FROM a FULL OUTER JOIN b ON a.month = b.month
