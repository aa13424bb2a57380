WITH classes (source_name, class_name) AS (
    SELECT 'campaign_contacts', y FROM (SELECT DISTINCT contact_id, y FROM campaign_contacts)
    UNION ALL SELECT 'specimens', species FROM specimens
    UNION ALL SELECT dataset, class_names[class_code + 1] FROM matrix_samples JOIN matrix_catalog USING (dataset)
)
SELECT source_name, class_name, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY source_name) AS share
FROM classes
WHERE class_name IS NOT NULL
GROUP BY source_name, class_name
