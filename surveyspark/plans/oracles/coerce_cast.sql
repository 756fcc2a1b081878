-- Ratings and age as doubles where the stripped text is an ASCII decimal number, else NULL.
SELECT respondent_id,
       CAST(NULLIF(regexp_extract(objective, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS objective,
       CAST(NULLIF(regexp_extract(subjective, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS subjective,
       CAST(NULLIF(regexp_extract(age, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS age
FROM survey_responses
