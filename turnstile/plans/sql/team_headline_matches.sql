-- One row per clean article and each eligible home team whose lower-cased name occurs in its lower-cased title.
SELECT t.team, m.month
FROM clean_media m
JOIN (SELECT DISTINCT home_team AS team FROM eligible_games WHERE home_team IS NOT NULL) t
  ON contains(lower(m.title), lower(t.team))
WHERE m.title IS NOT NULL
