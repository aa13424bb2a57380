WITH scored AS (
    SELECT DISTINCT model_name, contact_id, if(isnan(score), NULL, score) AS score,
           (y IS NOT DISTINCT FROM 'yes')::INT AS target, scored_at
    FROM contact_scores JOIN campaign_contacts USING (contact_id)
    WHERE NOT isnan(score)
)
SELECT model_name, make_timestamp(epoch_us(scored_at))::DATE AS score_day,
       count(*) FILTER (score >= 0.5 AND target = 1) AS true_positives,
       count(*) FILTER (score >= 0.5 AND target = 0) AS false_positives,
       count(*) FILTER (score < 0.5 AND target = 1) AS false_negatives,
       count(*) FILTER (score < 0.5 AND target = 0) AS true_negatives,
       (avg((score >= 0.5)::INT) FILTER (target = 1) + avg((score < 0.5)::INT) FILTER (target = 0)) / 2
           AS balanced_accuracy
FROM scored
GROUP BY ALL
