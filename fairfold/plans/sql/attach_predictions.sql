WITH scored AS (
    SELECT DISTINCT model_name, contact_id, if(isnan(score), NULL, score) AS score,
           (y IS NOT DISTINCT FROM 'yes')::INT AS target, age, job, contact, duration
    FROM contact_scores JOIN campaign_contacts USING (contact_id)
)
SELECT model_name, contact_id, score, (score >= 0.5)::INT AS predicted, target, predicted = target AS is_correct,
       age, job, contact, duration
FROM scored
