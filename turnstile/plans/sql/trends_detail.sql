SELECT period, term, geo, interest FROM clean_trends
