WITH residuals AS (
    SELECT DISTINCT dataset, model_name, sample_id, outcome, outcome - predicted_value AS residual
    FROM sample_predictions JOIN matrix_samples USING (sample_id)
    WHERE outcome IS NOT NULL AND NOT isnan(predicted_value)
), spans AS (
    SELECT dataset, model_name, if(min(residual) = max(residual), 0.5, 0) AS widening,
           min(residual) - widening AS low, max(residual) + widening AS high
    FROM residuals
    GROUP BY dataset, model_name
), bins AS (
    SELECT dataset, model_name, bin_no::INT AS bin_no, low + (bin_no - 1) * ((high - low) / 18) AS lower_edge,
           if(bin_no = 18, high, low + bin_no * ((high - low) / 18)) AS upper_edge
    FROM (SELECT *, unnest(range(1, 19)) AS bin_no FROM spans)
)
SELECT bins.*, count(*) FILTER (residual >= lower_edge AND (residual < upper_edge OR bin_no = 18)) AS n_rows
FROM bins JOIN residuals USING (dataset, model_name)
GROUP BY ALL
