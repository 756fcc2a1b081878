-- The weighted complete-case sample: recoded, filtered, standardized and post-stratified by race.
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
complete AS (
  SELECT * FROM clean
  WHERE race IS NOT NULL AND gender IS NOT NULL AND education IS NOT NULL AND immigration IS NOT NULL
    AND objective IS NOT NULL AND subjective IS NOT NULL AND age IS NOT NULL
), s AS (
  SELECT avg(objective) AS mo, stddev_samp(objective) AS so, avg(subjective) AS ms,
         stddev_samp(subjective) AS ss, avg(age) AS ma, stddev_samp(age) AS sa, count(*) AS n
  FROM complete
), lv AS (SELECT race, count(*) AS k FROM complete GROUP BY race),
tg AS (SELECT DISTINCT level_label, share FROM population_targets WHERE factor = 'race')
SELECT c.respondent_id, c.race, c.gender, c.education, c.immigration,
       (c.objective - s.mo) / s.so AS objective_z, (c.subjective - s.ms) / s.ss AS subjective_z,
       (c.age - s.ma) / s.sa AS age_z, tg.share / (lv.k / s.n) AS weight
FROM complete c CROSS JOIN s JOIN lv ON lv.race = c.race JOIN tg ON tg.level_label = c.race
