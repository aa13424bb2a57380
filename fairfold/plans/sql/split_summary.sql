WITH calls AS (
    SELECT DISTINCT contact_id, (y IS NOT DISTINCT FROM 'yes')::INT AS target FROM campaign_contacts
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY contact_id) - 1 AS row_pos, 3 * count(*) OVER () // 4 AS early,
           row_pos >= early // 2 AND row_pos < early AS validates
    FROM calls
), design AS (
    SELECT *, if(row_pos < early, 'early', 'late') AS segment,
           if(validates, ntile(4) OVER (PARTITION BY validates ORDER BY row_pos), NULL)::INT AS validation_fold
    FROM numbered
)
SELECT slice_name, min(row_pos) AS start_row, max(row_pos) AS end_row, count(*) AS n_rows,
       avg(target) AS positive_rate, if(slice_name LIKE 'fold%', min(row_pos), NULL) AS train_rows
FROM (SELECT *, unnest([segment, 'fold_' || validation_fold]) AS slice_name FROM design)
WHERE slice_name IS NOT NULL
GROUP BY slice_name
