SELECT * FROM clean_trends
