-- team_coverage_share
WITH homes AS (
    SELECT home_team AS team, month, CAST(row_number() OVER (PARTITION BY month ORDER BY avg(attendance) DESC, home_team) AS INTEGER) AS attendance_rank
    FROM eligible_games WHERE home_team IS NOT NULL GROUP BY home_team, month
),
named AS (SELECT team, month, count(*) AS mentions FROM team_headline_matches GROUP BY team, month),
both_sides AS (
    SELECT team, month, CAST(coalesce(mentions, 0) AS BIGINT) AS mentions, attendance_rank FROM homes FULL JOIN named USING (team, month)
)
SELECT team, month, mentions, CAST(sum(mentions) OVER w AS BIGINT) AS month_mentions, mentions / nullif(sum(mentions) OVER w, 0) AS share, attendance_rank
FROM both_sides WINDOW w AS (PARTITION BY month)
