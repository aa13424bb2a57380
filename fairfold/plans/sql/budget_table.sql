WITH scored AS (
    SELECT DISTINCT model_name, contact_id, if(isnan(score), NULL, score) AS score,
           (y IS NOT DISTINCT FROM 'yes')::INT AS target
    FROM contact_scores JOIN campaign_contacts USING (contact_id)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY score DESC NULLS LAST, contact_id) AS rank_no,
           count(*) OVER (PARTITION BY model_name) AS n, sum(target) OVER (PARTITION BY model_name) AS total
    FROM scored
)
SELECT model_name, budget_share, count(*) AS contacts, sum(target)::BIGINT AS responders,
       avg(target) AS response_rate, avg(target) / (nullif(total, 0) / n) AS lift_vs_base,
       coalesce(sum(target) / nullif(total, 0), 0) AS responders_captured_share
FROM (SELECT *, unnest([0.01, 0.05, 0.10, 0.20, 0.30]::DOUBLE[]) AS budget_share FROM ranked)
WHERE rank_no <= ceil(n * budget_share)
GROUP BY model_name, budget_share, n, total
