-- Raw game rows that cleaning rejects, with the first rule they break.
SELECT game_id, year, month, day, game_type, home_team, away_team, city, state, arena, attendance, ingested_at,
    CASE WHEN attendance_num IS NULL THEN 'attendance'
         WHEN year_num IS NULL THEN 'year'
         WHEN m IS NULL THEN 'month'
         WHEN day_num IS NULL THEN 'day'
         ELSE 'date' END AS reason
FROM game_parts
WHERE attendance_num IS NULL OR game_date IS NULL
