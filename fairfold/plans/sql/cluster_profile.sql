WITH logged AS (
    SELECT DISTINCT dataset, model_name, sample_id, class_code, predicted_code, features, feature_names
    FROM sample_predictions JOIN matrix_samples USING (sample_id) JOIN matrix_catalog USING (dataset)
    WHERE task = 'clustering' AND predicted_code IS NOT NULL
)
SELECT dataset, model_name, predicted_code AS cluster_code, feature_no::INT AS feature_no,
       feature_names[feature_no] AS feature_name, count(*) AS n_rows, avg(features[feature_no]) AS centre
FROM (SELECT *, generate_subscripts(features, 1) AS feature_no FROM logged)
GROUP BY ALL
