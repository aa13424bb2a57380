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
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY score DESC) AS point_no,
       score AS threshold, captured / called AS precision_value,
       coalesce(captured / nullif(total, 0), 1) AS recall_value
FROM steps
UNION ALL
SELECT DISTINCT model_name, 0, NULL::DOUBLE, 1, 0 FROM steps
