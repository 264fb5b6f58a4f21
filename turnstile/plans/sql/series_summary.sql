SELECT term, geo, CAST(count(DISTINCT period) AS BIGINT) AS months, min(period) AS first_period,
       max(period) AS last_period, avg(interest) AS avg_interest, max(interest) AS max_interest
FROM clean_trends GROUP BY term, geo
