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
), training AS (
    SELECT *, unnest(range(coalesce(validation_fold, 0) + 1, 5))::INT AS fold_no FROM design WHERE segment = 'early'
)
SELECT fold_no, target, count(*) AS class_rows, count(*) / sum(count(*)) OVER fold AS class_prior,
       row_number() OVER (fold ORDER BY count(*) DESC, target) = 1 AS is_majority,
       sum(count(*)) OVER fold / (count(*) OVER fold * count(*)) AS balanced_weight
FROM training
GROUP BY fold_no, target
WINDOW fold AS (PARTITION BY fold_no)
