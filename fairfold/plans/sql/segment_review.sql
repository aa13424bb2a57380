WITH scored AS (
    SELECT DISTINCT model_name, contact_id, if(isnan(score), NULL, score) AS score,
           (y IS NOT DISTINCT FROM 'yes')::INT AS target, contact
    FROM contact_scores JOIN campaign_contacts USING (contact_id)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY score DESC NULLS LAST, contact_id) AS rank_no,
           count(*) OVER (PARTITION BY model_name) AS n, sum(target) OVER (PARTITION BY model_name) AS total
    FROM scored
)
SELECT model_name, nullif(contact, 'unknown') AS channel, rank_no <= ceil(n * 0.10::DOUBLE) AS in_top_10_percent,
       count(*) AS n_rows, avg(target) AS response_rate, avg(score) AS mean_score
FROM ranked
GROUP BY ALL
