-- Raw search rows with the parsed month key and value (NULL where they do not parse).
SELECT *,
    CASE WHEN regexp_full_match(month, '\s*[0-9]{4}-[0-9]{2}(-[0-9]{2})?\s*')
              AND NOT starts_with(trim(month), '0000')
              AND TRY_CAST(trim(month) || CASE WHEN length(trim(month)) = 7 THEN '-01' ELSE '' END AS DATE) IS NOT NULL
         THEN TRY_CAST(substr(trim(month), 1, 7) || '-01' AS DATE)
    END AS period,
    CAST(NULLIF(regexp_extract(value, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS interest
FROM search_interest
