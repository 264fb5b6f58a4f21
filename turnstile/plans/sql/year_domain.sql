-- Distinct clean-game years with the overall first and last year.
SELECT DISTINCT year, min(year) OVER () AS min_year, max(year) OVER () AS max_year FROM clean_games
