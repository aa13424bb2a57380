WITH complete AS (
    SELECT * REPLACE (survey_year::VARCHAR AS survey_year)
    FROM (FROM specimens WHERE COLUMNS(*) IS NOT NULL)
    WHERE NOT isnan(COLUMNS('_(mm|g)$'))
)
SELECT feature_name, min(cell) AS observed_min, median(cell) AS observed_median, max(cell) AS observed_max,
       min(cell) - 0.12 * (max(cell) - min(cell)) AS control_min,
       max(cell) + 0.12 * (max(cell) - min(cell)) AS control_max
FROM (UNPIVOT complete ON COLUMNS('_(mm|g)$') INTO NAME feature_name VALUE cell)
GROUP BY feature_name
