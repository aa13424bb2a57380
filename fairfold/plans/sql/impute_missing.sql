WITH gaps AS (
    SELECT specimen_id, species, island, sex, survey_year::VARCHAR AS survey_year,
           if(isnan(COLUMNS('_(mm|g)$')), NULL, COLUMNS('_(mm|g)$'))
    FROM specimens
), training AS (
    FROM gaps WHERE species IS NOT NULL
), modes AS (
    SELECT name, cell
    FROM (UNPIVOT training ON island, sex, survey_year INTO NAME name VALUE cell)
    GROUP BY name, cell
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, cell) = 1
)
SELECT specimen_id,
       coalesce(island, (SELECT cell FROM modes WHERE name = 'island')) AS island,
       coalesce(bill_length_mm, (SELECT median(bill_length_mm) FROM training)) AS bill_length_mm,
       coalesce(bill_depth_mm, (SELECT median(bill_depth_mm) FROM training)) AS bill_depth_mm,
       coalesce(flipper_length_mm, (SELECT median(flipper_length_mm) FROM training)) AS flipper_length_mm,
       coalesce(body_mass_g, (SELECT median(body_mass_g) FROM training)) AS body_mass_g,
       coalesce(sex, (SELECT cell FROM modes WHERE name = 'sex')) AS sex,
       coalesce(survey_year, (SELECT cell FROM modes WHERE name = 'survey_year')) AS survey_year,
       (7 - list_count([gaps.island, gaps.sex, gaps.survey_year])
          - list_count([gaps.bill_length_mm, gaps.bill_depth_mm, gaps.flipper_length_mm, gaps.body_mass_g])
       )::INT AS cells_filled
FROM gaps
