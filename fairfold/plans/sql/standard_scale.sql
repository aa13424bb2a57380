WITH cells AS (
    SELECT sample_id, dataset, feature_no,
           if(min(cell) OVER feature = max(cell) OVER feature, 0,
              (cell - avg(cell) OVER feature) / stddev_pop(cell) OVER feature) AS standardized
    FROM (SELECT *, generate_subscripts(features, 1) AS feature_no, unnest(features) AS cell FROM matrix_samples)
    WINDOW feature AS (PARTITION BY dataset, feature_no)
)
SELECT sample_id, dataset, list(standardized ORDER BY feature_no) AS scaled FROM cells GROUP BY ALL
