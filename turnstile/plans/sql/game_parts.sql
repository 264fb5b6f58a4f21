-- Raw game rows with parsed attendance, year, day, month and date (NULL where they do not parse).
SELECT *,
        CASE WHEN y >= 1 AND m IS NOT NULL AND d IS NOT NULL
             THEN CAST(try_strptime(CAST(y AS VARCHAR) || '-' || CAST(m AS VARCHAR) || '-' || CAST(d AS VARCHAR), '%Y-%m-%d') AS DATE)
        END AS game_date
    FROM (
        SELECT *,
            TRY_CAST(trunc(year_num) AS INTEGER) AS y,
            TRY_CAST(trunc(day_num) AS INTEGER) AS d
        FROM (
            SELECT *,
                CAST(NULLIF(regexp_extract(attendance, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS attendance_num,
                CAST(NULLIF(regexp_extract(year, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS year_num,
                CAST(NULLIF(regexp_extract(day, '^\s*([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS day_num,
                CASE
                    WHEN regexp_full_match(lower(trim(month)), '0*([1-9]|1[0-2])') THEN CAST(lower(trim(month)) AS INTEGER)
                    ELSE CASE lower(trim(month))
                        WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4
                        WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8
                        WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12
                        WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 WHEN 'jun' THEN 6
                        WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11
                        WHEN 'dec' THEN 12
                    END
                END AS m
            FROM game_attendance
        )
    )
