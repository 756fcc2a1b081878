-- Race codes truncated to integers: 2 Asian, 3 Black or African American, 6 Hispanic or Latino, others White.
SELECT respondent_id, race AS race_code,
       CASE WHEN race IS NULL OR lower(CAST(race AS VARCHAR)) LIKE '%nan' THEN NULL
            WHEN trunc(race) = 2 THEN 'Asian' WHEN trunc(race) = 3 THEN 'Black or African American'
            WHEN trunc(race) = 6 THEN 'Hispanic or Latino' ELSE 'White' END AS race
FROM survey_responses
