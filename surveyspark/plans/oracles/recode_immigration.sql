-- Immigration answers: integer text 1 or 2 to Non-immigrant or Immigrant, else NULL.
SELECT respondent_id, immigration_status AS immigration_raw,
       CASE TRY_CAST(NULLIF(regexp_extract(immigration_status, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT)
            WHEN 1 THEN 'Non-immigrant' WHEN 2 THEN 'Immigrant' END AS immigration
FROM survey_responses
