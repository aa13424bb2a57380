WITH scores AS (
    SELECT DISTINCT model_name, contact_id, if(isnan(score), NULL, score) AS score FROM contact_scores
)
SELECT contact_id,
       CASE WHEN rerun.model_name IS NULL THEN 'only_live'
            WHEN live.model_name IS NULL THEN 'only_rerun'
            WHEN (live.score IS NULL) != (rerun.score IS NULL) THEN 'one_missing'
            WHEN abs(live.score - rerun.score) > 1e-8 THEN 'changed' END AS reason,
       live.score AS live_score, rerun.score AS rerun_score
FROM (FROM scores WHERE model_name = 'live') live
FULL JOIN (FROM scores WHERE model_name = 'live_rerun') rerun USING (contact_id)
WHERE reason IS NOT NULL
