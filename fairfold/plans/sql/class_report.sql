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
SELECT dataset, model_name, 'class' AS line_kind, code AS class_code,
       if(code >= 0, class_names[code + 1], NULL) AS class_name, precision_value, recall_value, f1, support
FROM classes JOIN matrix_catalog USING (dataset)
UNION ALL
SELECT dataset, model_name, 'accuracy', NULL, NULL, NULL, NULL, sum(correct) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY dataset, model_name
UNION ALL
SELECT dataset, model_name, 'macro avg', NULL, NULL,
       avg(precision_value), avg(recall_value), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY dataset, model_name
UNION ALL
SELECT dataset, model_name, 'weighted avg', NULL, NULL, weighted_avg(precision_value, support),
       weighted_avg(recall_value, support), weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY dataset, model_name
