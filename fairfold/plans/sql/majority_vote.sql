WITH logged AS (
    SELECT DISTINCT dataset, model_name, sample_id, class_code, predicted_code
    FROM sample_predictions JOIN matrix_samples USING (sample_id) JOIN matrix_catalog USING (dataset)
    WHERE task = 'classification' AND predicted_code IS NOT NULL
)
SELECT sample_id, dataset, predicted_code AS voted_code, count(*)::INT AS votes,
       (sum(count(*)) OVER (PARTITION BY sample_id))::INT AS voters
FROM logged
GROUP BY sample_id, dataset, predicted_code
QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY count(*) DESC, predicted_code) = 1
