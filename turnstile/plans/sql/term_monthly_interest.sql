SELECT term, geo, period, CAST(count(*) AS BIGINT) AS rows, avg(interest) AS avg_interest
FROM clean_trends GROUP BY term, geo, period
