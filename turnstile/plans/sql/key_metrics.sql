-- Headline numbers of the standard selection.
SELECT CAST(count(*) AS BIGINT) AS total_games, avg(attendance) AS avg_attendance,
       max(attendance) AS max_attendance, min(attendance) AS min_attendance,
       format('{:,}', CAST(round_even(avg(attendance), 0) AS BIGINT)) AS avg_label
FROM standard_selection
