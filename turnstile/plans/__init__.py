"""Jobs of (spark, data folder): the dashboard's results and the feed analyses."""
