-- The full race by education correlation grid in declared order, empty cells as null rows.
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
), g AS (
  SELECT race, education, CAST(count(*) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE x IS NULL OR y IS NULL) = 0 AND count(*) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
             THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END AS r FROM p GROUP BY 1, 2
), rl AS (SELECT * FROM (VALUES (1, 'American Indian or Alaska Native'), (2, 'Asian'),
            (3, 'Black or African American'),
            (4, 'Native Hawaiian, other Pacific Islander, other race, or multiracial'),
            (5, 'Hispanic or Latino'), (6, 'White')) AS t(race_order, race)),
el AS (SELECT * FROM (VALUES (1, 'High school or less'), (2, 'Some college or associate degree'),
            (3, 'Bachelor''s degree'), (4, 'Master''s degree or higher')) AS t(education_order, education))
SELECT CAST(rl.race_order AS INTEGER) AS race_order, CAST(el.education_order AS INTEGER) AS education_order,
       rl.race, el.education, CAST(coalesce(g.n, 0) AS BIGINT) AS n, g.r,
       CASE WHEN g.n > 2 THEN sqrt((1 - g.r * g.r) / (g.n - 2)) END AS se
FROM rl CROSS JOIN el LEFT JOIN g ON g.race = rl.race AND g.education = el.education
ORDER BY 1, 2
