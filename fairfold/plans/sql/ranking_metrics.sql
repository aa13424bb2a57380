WITH scored AS (
    SELECT DISTINCT model_name, contact_id, if(isnan(score), NULL, score) AS score,
           (y IS NOT DISTINCT FROM 'yes')::INT AS target
    FROM contact_scores JOIN campaign_contacts USING (contact_id)
    WHERE NOT isnan(score)
), steps AS (
    SELECT model_name, score, count(*) AS n, sum(target) AS hits,
           sum(count(*)) OVER so_far AS called, sum(sum(target)) OVER so_far AS captured,
           sum(sum(target)) OVER (PARTITION BY model_name) AS total
    FROM scored
    GROUP BY model_name, score
    WINDOW so_far AS (PARTITION BY model_name ORDER BY score DESC)
)
SELECT model_name, sum(n)::BIGINT AS n_rows, total / sum(n) AS base_rate,
       coalesce(sum(hits * captured / called) / nullif(total, 0), 0) AS average_precision,
       average_precision / nullif(base_rate, 0) AS ap_lift,
       sum((n - hits) * (captured - hits / 2)) / nullif(total * (sum(n) - total), 0) AS roc_auc
FROM steps
GROUP BY model_name, total
