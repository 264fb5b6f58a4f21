WITH teams AS (SELECT DISTINCT home_team AS team FROM eligible_games WHERE home_team IS NOT NULL),
att AS (SELECT home_team AS team, month, avg(attendance) AS avg_attendance FROM eligible_games
        WHERE home_team IS NOT NULL GROUP BY 1, 2),
sig AS (SELECT t.team, c.period AS month, avg(c.interest) AS avg_interest
        FROM clean_trends c JOIN teams t ON lower(c.term) = lower(t.team) GROUP BY 1, 2)
SELECT coalesce(att.team, sig.team) AS team, coalesce(att.month, sig.month) AS month, avg_attendance, avg_interest
FROM att FULL OUTER JOIN sig ON att.team = sig.team AND att.month = sig.month
