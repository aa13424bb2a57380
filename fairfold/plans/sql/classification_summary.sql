WITH logged AS (
    SELECT DISTINCT dataset, model_name, sample_id, class_code, predicted_code
    FROM sample_predictions JOIN matrix_samples USING (sample_id) JOIN matrix_catalog USING (dataset)
    WHERE task = 'classification' AND predicted_code IS NOT NULL AND class_code IS NOT NULL
), classes AS (
    SELECT dataset, model_name, code, count(*) FILTER (class_code = code) AS support,
           count(*) FILTER (predicted_code = code) AS claimed, count(*) FILTER (class_code = predicted_code) AS correct,
           correct / greatest(claimed, 1) AS precision_value, correct / greatest(support, 1) AS recall_value,
           2 * correct / (support + claimed) AS f1
    FROM (SELECT *, unnest(list_distinct([class_code, predicted_code])) AS code FROM logged)
    GROUP BY dataset, model_name, code
)
SELECT dataset, model_name, sum(support)::BIGINT AS n_samples, sum(correct) / sum(support) AS accuracy,
       avg(recall_value) FILTER (support > 0) AS balanced_accuracy, avg(f1) AS macro_f1,
       sum(f1 * support) / sum(support) AS weighted_f1
FROM classes
GROUP BY ALL
