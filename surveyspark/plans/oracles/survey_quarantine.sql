-- Responses with a rating or age that is present, not a missing token, and not a decimal number.
WITH b AS (
  SELECT respondent_id, objective, subjective, age,
         objective IS NOT NULL AND lower(regexp_replace(objective, '^\s+|\s+$', '', 'g')) NOT IN ('', 'na', 'n/a', 'nan', 'null')
           AND NOT regexp_matches(objective, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') AS bo,
         subjective IS NOT NULL AND lower(regexp_replace(subjective, '^\s+|\s+$', '', 'g')) NOT IN ('', 'na', 'n/a', 'nan', 'null')
           AND NOT regexp_matches(subjective, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') AS bs,
         age IS NOT NULL AND lower(regexp_replace(age, '^\s+|\s+$', '', 'g')) NOT IN ('', 'na', 'n/a', 'nan', 'null')
           AND NOT regexp_matches(age, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') AS ba
  FROM survey_responses
)
SELECT respondent_id, objective, subjective, age,
       concat_ws(',', CASE WHEN bo THEN 'objective' END, CASE WHEN bs THEN 'subjective' END,
                 CASE WHEN ba THEN 'age' END) AS reason
FROM b WHERE bo OR bs OR ba
