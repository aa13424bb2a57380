SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY score DESC NULLS LAST, contact_id) AS rank_no,
       rank_no <= ceil(count(*) OVER (PARTITION BY model_name) * 0.10::DOUBLE) AS in_budget
FROM (SELECT DISTINCT model_name, contact_id, if(isnan(score), NULL, score) AS score FROM contact_scores)
