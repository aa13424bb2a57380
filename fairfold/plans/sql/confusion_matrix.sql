WITH logged AS (
    SELECT DISTINCT dataset, model_name, sample_id, class_code, predicted_code
    FROM sample_predictions JOIN matrix_samples USING (sample_id) JOIN matrix_catalog USING (dataset)
    WHERE task = 'classification' AND predicted_code IS NOT NULL AND class_code IS NOT NULL
), labels_seen AS (
    SELECT DISTINCT dataset, model_name, unnest([class_code, predicted_code]) AS code FROM logged
)
SELECT dataset, model_name, class_code AS actual_code, predicted_code, count(sample_id) AS n_rows
FROM labels_seen AS actual (dataset, model_name, class_code)
JOIN labels_seen AS predicted (dataset, model_name, predicted_code) USING (dataset, model_name)
LEFT JOIN logged USING (dataset, model_name, class_code, predicted_code)
GROUP BY ALL
