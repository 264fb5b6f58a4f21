SELECT term, geo, CAST(year(period) AS INTEGER) AS year, CAST(count(DISTINCT period) AS BIGINT) AS months,
       avg(interest) AS avg_interest
FROM clean_trends GROUP BY 1, 2, 3
