WITH calls AS (
    SELECT DISTINCT contact_id, age, campaign, nullif(pdays, 999) AS pdays_clean,
           (pdays IS NOT DISTINCT FROM 999)::INT AS pdays_was_999, previous,
           if(isnan(COLUMNS('^(emp|cons|euribor|nr)')), NULL, COLUMNS('^(emp|cons|euribor|nr)')),
           nullif(COLUMNS('^(job|marital|education|credit_default|housing|loan)$'), 'unknown'),
           nullif(COLUMNS('^(contact|contact_month|day_of_week|poutcome)$'), 'unknown'),
           (y IS NOT DISTINCT FROM 'yes')::INT AS target
    FROM campaign_contacts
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
), numbers AS (
    SELECT fold_no, feature_name, cell, coalesce(median(cell) OVER (PARTITION BY fold_no, feature_name), 0) AS fill
    FROM training UNPIVOT INCLUDE NULLS (cell FOR feature_name IN (
        age, campaign, pdays_clean, pdays_was_999, previous,
        emp_var_rate, cons_price_idx, cons_conf_idx, euribor3m, nr_employed))
), levels AS (
    SELECT fold_no, feature_name, cell, count(cell) AS copies
    FROM training UNPIVOT INCLUDE NULLS (cell FOR feature_name IN (
        job, marital, education, credit_default, housing, loan, contact, contact_month, day_of_week, poutcome))
    GROUP BY ALL
)
SELECT fold_no, feature_name, fill AS fill_number, avg(filled) AS scaler_mean,
       if(min(filled) = max(filled), 1, stddev_pop(filled)) AS scaler_scale,
       NULL::VARCHAR AS fill_level, NULL::INT AS level_count
FROM (SELECT *, coalesce(cell, fill) AS filled FROM numbers)
GROUP BY fold_no, feature_name, fill
UNION ALL
SELECT fold_no, feature_name, NULL, NULL, NULL, first(cell ORDER BY copies DESC, cell), count(cell)::INT
FROM levels
GROUP BY fold_no, feature_name
