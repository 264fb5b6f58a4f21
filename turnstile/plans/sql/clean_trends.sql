-- Clean search rows: a valid month key and a numeric value.
SELECT period, term, geo, interest FROM trend_parts WHERE period IS NOT NULL AND interest IS NOT NULL
