WITH scored AS (
    SELECT DISTINCT model_name, contact_id, if(isnan(score), NULL, score) AS score,
           (y IS NOT DISTINCT FROM 'yes')::INT AS target, branch_id
    FROM contact_scores JOIN campaign_contacts USING (contact_id)
), flagged AS (
    SELECT *,
           row_number() OVER (branch ORDER BY score DESC NULLS LAST, contact_id)
               <= ceil(count(*) OVER branch * 0.10::DOUBLE) AS is_local,
           row_number() OVER (company ORDER BY score DESC NULLS LAST, contact_id)
               <= ceil(count(*) OVER company * 0.10::DOUBLE) AS is_global
    FROM scored
    WINDOW branch AS (PARTITION BY model_name, branch_id), company AS (PARTITION BY model_name)
)
SELECT model_name, branch_id, count(*) AS n_rows, sum(target)::BIGINT AS responders,
       count(*) FILTER (is_local) AS local_contacts,
       count(*) FILTER (is_local AND target = 1) AS local_responders,
       local_responders / local_contacts / nullif(avg(target), 0) AS local_lift,
       count(*) FILTER (is_global) AS global_contacts,
       count(*) FILTER (is_global AND target = 1) AS global_responders
FROM flagged
GROUP BY model_name, branch_id
