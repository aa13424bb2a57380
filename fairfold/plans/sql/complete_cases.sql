SELECT * REPLACE (survey_year::VARCHAR AS survey_year)
FROM (FROM specimens WHERE COLUMNS(*) IS NOT NULL)
WHERE NOT isnan(COLUMNS('_(mm|g)$'))
