-- Coerced age next to the same value with 0 treated as missing.
SELECT respondent_id, CAST(NULLIF(regexp_extract(age, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS age_raw,
       NULLIF(CAST(NULLIF(regexp_extract(age, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE), 0) AS age_clean
FROM survey_responses
