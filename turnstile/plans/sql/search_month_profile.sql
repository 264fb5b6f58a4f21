SELECT CAST(month(period) AS INTEGER) AS month_index, strftime(min(period), '%b') AS month_name,
       CAST(count(*) AS BIGINT) AS rows, avg(interest) AS avg_interest
FROM clean_trends WHERE term = 'pro hoops league' GROUP BY 1
