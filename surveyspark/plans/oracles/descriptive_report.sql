-- Group profiles under four groupings: race, raw gender answer, education, race x education.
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
  SELECT GROUPING(race, gender, education) AS gid, race, gender, education, CAST(count(*) AS BIGINT) AS n,
         avg(x) AS mean_objective, stddev_samp(x) AS sd_objective, avg(y) AS mean_subjective,
         stddev_samp(y) AS sd_subjective, CASE WHEN count(*) FILTER (WHERE x IS NULL OR y IS NULL) = 0 AND count(*) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
             THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END AS r
  FROM p GROUP BY GROUPING SETS ((race), (gender), (education), (race, education))
)
SELECT CASE gid WHEN 3 THEN 'race' WHEN 5 THEN 'gender' WHEN 6 THEN 'education' ELSE 'race_education' END AS grouping,
       race, gender, education, n, mean_objective, sd_objective, mean_subjective, sd_subjective, r,
       CASE WHEN n > 2 THEN sqrt((1 - r * r) / (n - 2)) END AS se
FROM g WHERE NOT (gid = 5 AND gender IS NULL)
