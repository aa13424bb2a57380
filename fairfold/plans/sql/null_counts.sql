WITH gaps AS (
    UNPIVOT (
        SELECT 'specimens' AS table_name, COLUMNS('^(species|island|sex|survey_year)$') IS NULL,
               isnan(COLUMNS('_(mm|g)$')) IS NOT FALSE
        FROM specimens
    ) ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE is_missing
    UNION ALL
    UNPIVOT (
        SELECT 'campaign_contacts' AS table_name,
               COLUMNS(* EXCLUDE (
                   contact_id, branch_id, loaded_at, emp_var_rate, cons_price_idx, cons_conf_idx, euribor3m, nr_employed
               )) IS NULL,
               isnan(COLUMNS('^(emp_var_rate|cons_price_idx|cons_conf_idx|euribor3m|nr_employed)$')) IS NOT FALSE
        FROM (SELECT DISTINCT * FROM campaign_contacts)
    ) ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE is_missing
)
SELECT table_name, column_name, count(*) FILTER (is_missing) AS missing_count, count(*) AS n_rows
FROM gaps
GROUP BY ALL
