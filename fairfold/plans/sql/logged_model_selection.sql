WITH scored AS (
    SELECT DISTINCT model_name, contact_id, if(isnan(score), NULL, score) AS score,
           (y IS NOT DISTINCT FROM 'yes')::INT AS target
    FROM contact_scores JOIN campaign_contacts USING (contact_id)
    WHERE NOT isnan(score)
), blocks AS (
    SELECT contact_id, ntile(4) OVER (ORDER BY contact_id) AS block FROM (SELECT DISTINCT contact_id FROM scored)
), steps AS (
    SELECT model_name, block, count(*) AS n, sum(target) AS hits,
           sum(count(*)) OVER so_far AS called, sum(sum(target)) OVER so_far AS captured
    FROM scored JOIN blocks USING (contact_id)
    GROUP BY model_name, block, score
    WINDOW so_far AS (PARTITION BY model_name, block ORDER BY score DESC)
), measured AS (
    SELECT model_name, coalesce(sum(hits * captured / called) / nullif(sum(hits), 0), 0) AS ap,
           ap / nullif(sum(hits) / sum(n), 0) AS lift,
           sum((n - hits) * (captured - hits / 2)) / nullif(sum(hits) * sum(n - hits), 0) AS auc
    FROM steps
    GROUP BY model_name, block
)
SELECT model_name, count(*)::INT AS n_blocks, avg(ap) AS ap_mean, stddev_pop(ap) AS ap_std,
       avg(lift) AS lift_mean, avg(auc) AS auc_mean,
       (row_number() OVER (ORDER BY round(avg(ap), 9) DESC, model_name))::INT AS place
FROM measured
GROUP BY model_name
