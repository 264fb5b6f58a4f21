-- Clean games: numeric attendance and a real calendar date from year, month, day.
SELECT
    game_id,
    CAST(year(game_date) AS INTEGER) AS year,
    game_date,
    CAST(date_trunc('month', game_date) AS DATE) AS month,
    dayname(game_date) AS day_of_week,
    strftime(game_date, '%b') AS month_name,
    game_type, home_team, away_team, city, state, arena,
    attendance_num AS attendance,
    ingested_at
FROM game_parts
WHERE attendance_num IS NOT NULL AND game_date IS NOT NULL
