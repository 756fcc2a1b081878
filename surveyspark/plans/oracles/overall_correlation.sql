-- Pearson correlation of objective and subjective rating over the whole descriptive survey.
WITH p AS (
  SELECT CASE WHEN lower(CAST(objective AS VARCHAR)) LIKE '%nan' THEN NULL ELSE objective END AS x,
         CASE WHEN lower(CAST(subjective AS VARCHAR)) LIKE '%nan' THEN NULL ELSE subjective END AS y
  FROM survey_profiles
), g AS (
  SELECT CAST(count(*) AS BIGINT) AS n,
         count(*) FILTER (WHERE x IS NULL OR y IS NULL) AS bad,
         regr_sxy(y, x) AS sxy, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy
  FROM p
), r AS (
  SELECT n, CASE WHEN bad = 0 AND n >= 2 AND sxx > 0 AND syy > 0
                 THEN greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END AS r
  FROM g
)
SELECT n, r,
       CASE WHEN n > 2 THEN sqrt((1 - r * r) / (n - 2)) END AS se,
       r - CASE WHEN n > 2 THEN sqrt((1 - r * r) / (n - 2)) END AS lower,
       r + CASE WHEN n > 2 THEN sqrt((1 - r * r) / (n - 2)) END AS upper
FROM r
