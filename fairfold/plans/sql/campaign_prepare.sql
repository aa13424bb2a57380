SELECT DISTINCT contact_id, age, campaign, nullif(pdays, 999) AS pdays_clean,
       (pdays IS NOT DISTINCT FROM 999)::INT AS pdays_was_999, previous,
       if(isnan(COLUMNS('^(emp|cons|euribor|nr)')), NULL, COLUMNS('^(emp|cons|euribor|nr)')),
       nullif(COLUMNS('^(job|marital|education|credit_default|housing|loan)$'), 'unknown'),
       nullif(COLUMNS('^(contact|contact_month|day_of_week|poutcome)$'), 'unknown'),
       (y IS NOT DISTINCT FROM 'yes')::INT AS target
FROM campaign_contacts
