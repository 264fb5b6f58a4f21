WITH m AS (SELECT term, geo, period, avg(interest) AS a FROM clean_trends GROUP BY term, geo, period),
p AS (SELECT term, geo, max(a) AS peak FROM m GROUP BY term, geo)
SELECT m.term, m.geo, min(m.period) AS peak_period, max(m.a) AS peak_interest, CAST(count(*) AS BIGINT) AS peak_ties
FROM m JOIN p ON m.term = p.term AND m.geo IS NOT DISTINCT FROM p.geo AND m.a = p.peak
GROUP BY m.term, m.geo
