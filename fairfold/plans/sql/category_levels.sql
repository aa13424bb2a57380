WITH complete AS (
    SELECT * REPLACE (survey_year::VARCHAR AS survey_year)
    FROM (FROM specimens WHERE COLUMNS(*) IS NOT NULL)
    WHERE NOT isnan(COLUMNS('_(mm|g)$'))
)
SELECT feature_name, level_text, (row_number() OVER (PARTITION BY feature_name ORDER BY level_text))::INT AS level_no
FROM (UNPIVOT complete ON island, sex, survey_year INTO NAME feature_name VALUE level_text)
GROUP BY feature_name, level_text
