WITH logged AS (
    SELECT DISTINCT dataset, model_name, sample_id, class_code, predicted_code, features
    FROM sample_predictions JOIN matrix_samples USING (sample_id) JOIN matrix_catalog USING (dataset)
    WHERE task = 'classification' AND predicted_code IS NOT NULL AND class_code IS NOT NULL
)
SELECT model_name, sample_id, dataset, class_code AS actual_code, predicted_code, features,
       row_number() OVER (model ORDER BY sample_id) AS error_no, count(*) OVER model AS error_count
FROM logged
WHERE class_code != predicted_code
WINDOW model AS (PARTITION BY dataset, model_name)
