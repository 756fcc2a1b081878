-- Responses whose coerced ratings and age (0 as missing) are all present.
WITH c AS (
  SELECT respondent_id,
         CAST(NULLIF(regexp_extract(objective, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS objective,
         CAST(NULLIF(regexp_extract(subjective, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS subjective,
         NULLIF(CAST(NULLIF(regexp_extract(age, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE), 0) AS age
  FROM survey_responses
)
SELECT * FROM c WHERE objective IS NOT NULL AND subjective IS NOT NULL AND age IS NOT NULL
