-- Rows left after each cleaning stage of the analytic sample.
WITH clean AS (
  SELECT respondent_id,
         CASE WHEN race IS NULL OR lower(CAST(race AS VARCHAR)) LIKE '%nan' THEN NULL
              WHEN trunc(race) = 2 THEN 'Asian' WHEN trunc(race) = 3 THEN 'Black or African American'
              WHEN trunc(race) = 6 THEN 'Hispanic or Latino' ELSE 'White' END AS race,
         CASE WHEN regexp_matches(gender, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$')
              THEN CASE CAST(regexp_extract(gender, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' END
              WHEN lower(regexp_replace(gender, '^\s+|\s+$', '', 'g')) IN ('m', 'male', 'man', 'men', 'boy') THEN 'Male'
              WHEN lower(regexp_replace(gender, '^\s+|\s+$', '', 'g')) IN ('f', 'female', 'woman', 'women', 'girl') THEN 'Female'
         END AS gender,
         CASE WHEN education IS NULL OR lower(CAST(education AS VARCHAR)) LIKE '%nan' THEN NULL
              WHEN education <= 6 THEN 'High school or less'
              WHEN education >= 7 AND education <= 10 THEN 'Some college or associate degree'
              WHEN education = 11 THEN 'Bachelor''s degree' ELSE 'Master''s degree or higher' END AS education,
         CASE TRY_CAST(NULLIF(regexp_extract(immigration_status, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT)
              WHEN 1 THEN 'Non-immigrant' WHEN 2 THEN 'Immigrant' END AS immigration,
         CAST(NULLIF(regexp_extract(objective, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS objective,
         CAST(NULLIF(regexp_extract(subjective, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS subjective,
         NULLIF(CAST(NULLIF(regexp_extract(age, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE), 0) AS age
  FROM survey_responses
),
k AS (
  SELECT count(*) AS loaded,
         count(*) FILTER (WHERE race IS NOT NULL) AS r,
         count(*) FILTER (WHERE race IS NOT NULL AND gender IS NOT NULL) AS g,
         count(*) FILTER (WHERE race IS NOT NULL AND gender IS NOT NULL AND education IS NOT NULL) AS e,
         count(*) FILTER (WHERE race IS NOT NULL AND gender IS NOT NULL AND education IS NOT NULL
                          AND immigration IS NOT NULL) AS i,
         count(*) FILTER (WHERE race IS NOT NULL AND gender IS NOT NULL AND education IS NOT NULL
                          AND immigration IS NOT NULL AND objective IS NOT NULL AND subjective IS NOT NULL
                          AND age IS NOT NULL) AS c
  FROM clean
)
SELECT * FROM (
  SELECT 1 AS stage_order, 'loaded' AS stage, CAST(loaded AS BIGINT) AS n_rows FROM k
  UNION ALL SELECT 2, 'recoded', CAST(loaded AS BIGINT) FROM k
  UNION ALL SELECT 3, 'race', CAST(r AS BIGINT) FROM k
  UNION ALL SELECT 4, 'gender', CAST(g AS BIGINT) FROM k
  UNION ALL SELECT 5, 'education', CAST(e AS BIGINT) FROM k
  UNION ALL SELECT 6, 'immigration', CAST(i AS BIGINT) FROM k
  UNION ALL SELECT 7, 'complete', CAST(c AS BIGINT) FROM k
  UNION ALL SELECT 8, 'final', CAST(c AS BIGINT) FROM k
) ORDER BY stage_order
