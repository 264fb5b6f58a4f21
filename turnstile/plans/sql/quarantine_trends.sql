-- Raw search rows with a bad month or a non-numeric value.
SELECT month, term, geo, value, CASE WHEN period IS NULL THEN 'month' ELSE 'value' END AS reason
FROM trend_parts WHERE period IS NULL OR interest IS NULL
