WITH scored AS (
    SELECT DISTINCT model_name, contact_id, if(isnan(score), NULL, score) AS score,
           (y IS NOT DISTINCT FROM 'yes')::INT AS target
    FROM contact_scores JOIN campaign_contacts USING (contact_id)
), banded AS (
    SELECT *, ntile(10) OVER (PARTITION BY model_name ORDER BY score DESC NULLS LAST, contact_id) AS band
    FROM scored
)
SELECT model_name, band::INT AS score_band, count(*) AS n_rows, avg(score) AS mean_score,
       avg(target) AS response_rate, min(score) AS min_score, max(score) AS max_score
FROM banded
GROUP BY ALL
