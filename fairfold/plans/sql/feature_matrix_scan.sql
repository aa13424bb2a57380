SELECT sample_id, feature_no::INT AS feature_no, dataset, feature_names[feature_no] AS feature_name,
       features[feature_no] AS feature_value, class_names[class_code + 1] AS class_name, outcome
FROM (SELECT *, generate_subscripts(features, 1) AS feature_no FROM matrix_samples)
JOIN matrix_catalog USING (dataset)
