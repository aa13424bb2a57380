WITH calls AS (
    SELECT DISTINCT contact_id FROM campaign_contacts
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY contact_id) - 1 AS row_pos, 3 * count(*) OVER () // 4 AS early,
           row_pos >= early // 2 AND row_pos < early AS validates
    FROM calls
), design AS (
    SELECT *, if(row_pos < early, 'early', 'late') AS segment,
           if(validates, ntile(4) OVER (PARTITION BY validates ORDER BY row_pos), NULL)::INT AS validation_fold
    FROM numbered
)
SELECT contact_id, row_pos, segment, validation_fold FROM design
