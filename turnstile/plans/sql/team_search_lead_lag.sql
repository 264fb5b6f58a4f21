-- Per team and lag -3..3: attendance of month m against searches for the team's name in month m + lag.
WITH teams AS (SELECT DISTINCT home_team AS team FROM eligible_games WHERE home_team IS NOT NULL),
att AS (SELECT home_team AS team, month, avg(attendance) AS x FROM eligible_games
        WHERE home_team IS NOT NULL GROUP BY 1, 2),
sig AS (SELECT t.team, c.period AS month, avg(c.interest) AS y
        FROM clean_trends c JOIN teams t ON lower(c.term) = lower(t.team) GROUP BY 1, 2),
team_months AS (SELECT DISTINCT team FROM (SELECT team FROM att UNION ALL SELECT team FROM sig)),
lags AS (SELECT CAST(range AS INTEGER) AS lag FROM range(-3, 4)),
pairs AS (
    SELECT att.team, lags.lag, att.x, sig.y FROM lags CROSS JOIN att
    JOIN sig ON sig.team = att.team AND sig.month = CAST(att.month + to_months(lags.lag) AS DATE)
)
SELECT tm.team, lags.lag, CAST(count(p.x) AS BIGINT) AS pairs,
       CASE WHEN count(p.x) >= 2 AND var_pop(p.x) > 0 AND var_pop(p.y) > 0 THEN corr(p.x, p.y) END AS correlation
FROM team_months tm CROSS JOIN lags
LEFT JOIN pairs p ON p.team = tm.team AND p.lag = lags.lag
GROUP BY tm.team, lags.lag
