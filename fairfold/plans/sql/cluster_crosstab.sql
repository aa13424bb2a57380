WITH logged AS (
    SELECT DISTINCT dataset, model_name, sample_id, class_code, predicted_code
    FROM sample_predictions JOIN matrix_samples USING (sample_id) JOIN matrix_catalog USING (dataset)
    WHERE task = 'clustering' AND predicted_code IS NOT NULL AND class_code IS NOT NULL
)
SELECT dataset, model_name, class_code, predicted_code AS cluster_code, class_names[class_code + 1] AS class_name,
       count(sample_id) AS n_rows
FROM (SELECT DISTINCT dataset, model_name, class_code FROM logged)
JOIN (SELECT DISTINCT dataset, model_name, predicted_code FROM logged) USING (dataset, model_name)
JOIN matrix_catalog USING (dataset)
LEFT JOIN logged USING (dataset, model_name, class_code, predicted_code)
GROUP BY ALL
