SELECT dataset, feature_no::INT AS feature_no, feature_names[feature_no] AS feature_name,
       count(*) AS n_rows, avg(cell) AS mean_value, stddev_samp(cell) AS std_value, min(cell) AS min_value,
       quantile_cont(cell, 0.25) AS q25, quantile_cont(cell, 0.5) AS q50, quantile_cont(cell, 0.75) AS q75,
       max(cell) AS max_value
FROM (SELECT dataset, generate_subscripts(features, 1) AS feature_no, unnest(features) AS cell FROM matrix_samples)
JOIN matrix_catalog USING (dataset)
GROUP BY ALL
