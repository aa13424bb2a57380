WITH cells AS (
    UNPIVOT (SELECT DISTINCT * FROM campaign_contacts)
    ON job, marital, education, credit_default, housing, loan, contact, contact_month, day_of_week, poutcome, y
    INTO NAME column_name VALUE cell
)
SELECT column_name, count(*) AS unknown_count, (row_number() OVER (ORDER BY count(*) DESC, column_name))::INT AS place
FROM cells
WHERE cell = 'unknown'
GROUP BY column_name
