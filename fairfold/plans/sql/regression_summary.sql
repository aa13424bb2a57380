WITH residuals AS (
    SELECT DISTINCT dataset, model_name, sample_id, outcome, outcome - predicted_value AS residual
    FROM sample_predictions JOIN matrix_samples USING (sample_id)
    WHERE outcome IS NOT NULL AND NOT isnan(predicted_value)
)
SELECT dataset, model_name, count(*) AS n_samples, sqrt(avg(residual * residual)) AS rmse, avg(abs(residual)) AS mae,
       CASE WHEN count(*) = 1 THEN NULL
            WHEN min(outcome) = max(outcome) THEN (mae = 0)::INT
            ELSE 1 - avg(residual * residual) / var_pop(outcome) END AS r2
FROM residuals
GROUP BY dataset, model_name
