WITH scored AS (
    SELECT DISTINCT model_name, contact_id, if(isnan(score), NULL, score) AS score,
           (y IS NOT DISTINCT FROM 'yes')::INT AS target
    FROM contact_scores JOIN campaign_contacts USING (contact_id)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY score DESC NULLS LAST, contact_id) AS rank_no,
           count(*) OVER (PARTITION BY model_name) AS n, sum(target) OVER (PARTITION BY model_name) AS total
    FROM scored
)
SELECT model_name, contact_id, rank_no, target, score, rank_no / n AS share_contacted,
       coalesce(sum(target) OVER so_far / nullif(total, 0), 0) AS responders_captured_share
FROM ranked
WINDOW so_far AS (PARTITION BY model_name ORDER BY rank_no)
