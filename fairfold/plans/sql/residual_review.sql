WITH residuals AS (
    SELECT DISTINCT dataset, model_name, sample_id, outcome, outcome - predicted_value AS residual
    FROM sample_predictions JOIN matrix_samples USING (sample_id)
    WHERE outcome IS NOT NULL AND NOT isnan(predicted_value)
)
SELECT dataset, model_name,
       count(*) AS n_rows, avg(residual) AS mean_value, stddev_samp(residual) AS std_value, min(residual) AS min_value,
       quantile_cont(residual, 0.25) AS q25, quantile_cont(residual, 0.5) AS q50, quantile_cont(residual, 0.75) AS q75,
       max(residual) AS max_value
FROM residuals
GROUP BY ALL
