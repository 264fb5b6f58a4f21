SELECT team, month, CAST(count(*) AS BIGINT) AS mentions FROM team_headline_matches GROUP BY team, month
