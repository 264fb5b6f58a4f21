SELECT home_team, CAST(count(*) AS BIGINT) AS games,
       CASE WHEN min(year) < max(year) THEN regr_slope(attendance, year - 2000) END AS slope,
       CASE WHEN min(year) < max(year) THEN regr_intercept(attendance, year - 2000) END AS intercept
FROM current_eligible_games WHERE home_team IS NOT NULL GROUP BY home_team
