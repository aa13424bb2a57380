SELECT dataset, class_code, class_names[class_code + 1] AS class_name, sample_id, features
FROM matrix_samples JOIN matrix_catalog USING (dataset)
WHERE class_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dataset, class_code ORDER BY sample_id) = 1
