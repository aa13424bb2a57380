WITH logged AS (
    SELECT DISTINCT dataset, model_name, sample_id, class_code, predicted_code
    FROM sample_predictions JOIN matrix_samples USING (sample_id) JOIN matrix_catalog USING (dataset)
    WHERE task = 'clustering' AND predicted_code IS NOT NULL AND class_code IS NOT NULL
), partners AS (
    SELECT dataset, model_name,
           count(*) OVER (PARTITION BY dataset, model_name, class_code) - 1 AS in_class,
           count(*) OVER (PARTITION BY dataset, model_name, predicted_code) - 1 AS in_cluster,
           count(*) OVER (PARTITION BY dataset, model_name, class_code, predicted_code) - 1 AS in_both
    FROM logged
), pairs AS (
    SELECT dataset, model_name, count(*) AS n, sum(in_class) / 2 AS a, sum(in_cluster) / 2 AS b, sum(in_both) / 2 AS s,
           a * b / nullif(n * (n - 1) / 2, 0) AS expected
    FROM partners
    GROUP BY dataset, model_name
)
SELECT dataset, model_name, n AS n_samples,
       coalesce((s - expected) / nullif((a + b) / 2 - expected, 0), 1) AS adjusted_rand_index
FROM pairs
