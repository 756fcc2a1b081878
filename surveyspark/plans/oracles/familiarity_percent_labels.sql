-- Familiar-with-AI share per race group and its one-decimal percentage label.
WITH p AS (
  SELECT CASE WHEN race IS NULL OR lower(CAST(race AS VARCHAR)) LIKE '%nan' THEN 'White'
              WHEN race = 1 THEN 'American Indian or Alaska Native' WHEN race = 2 THEN 'Asian'
              WHEN race = 3 THEN 'Black or African American'
              WHEN race = 4 THEN 'Native Hawaiian, other Pacific Islander, other race, or multiracial'
              WHEN race = 6 THEN 'Hispanic or Latino' ELSE 'White' END AS race,
         CASE WHEN education IS NULL OR lower(CAST(education AS VARCHAR)) LIKE '%nan' THEN 'Master''s degree or higher'
              WHEN education <= 6 THEN 'High school or less'
              WHEN education >= 7 AND education <= 10 THEN 'Some college or associate degree'
              WHEN education = 11 THEN 'Bachelor''s degree' ELSE 'Master''s degree or higher' END AS education,
         gender,
         CASE WHEN lower(CAST(objective AS VARCHAR)) LIKE '%nan' THEN NULL ELSE objective END AS x,
         CASE WHEN lower(CAST(subjective AS VARCHAR)) LIKE '%nan' THEN NULL ELSE subjective END AS y,
         CASE WHEN lower(CAST(familarity AS VARCHAR)) LIKE '%nan' THEN NULL ELSE familarity END AS f
  FROM survey_profiles
), z AS (
  SELECT *, (x - avg(x) OVER ()) / NULLIF(stddev_samp(x) OVER (), 0) AS xz,
            (y - avg(y) OVER ()) / NULLIF(stddev_samp(y) OVER (), 0) AS yz
  FROM p
), s AS (SELECT race, avg(CASE WHEN f > 4 THEN 1.0 ELSE 0.0 END) AS share FROM p GROUP BY 1)
SELECT race, share, printf('%.1f%%', share * 100) AS label FROM s
