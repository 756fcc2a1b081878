-- Rating profile and correlation per occupation code (NULL codes dropped).
WITH p AS (
  SELECT occupation_code,
         CASE WHEN lower(CAST(objective AS VARCHAR)) LIKE '%nan' THEN NULL ELSE objective END AS x,
         CASE WHEN lower(CAST(subjective AS VARCHAR)) LIKE '%nan' THEN NULL ELSE subjective END AS y
  FROM survey_profiles WHERE occupation_code IS NOT NULL
), g AS (
  SELECT occupation_code, CAST(count(*) AS BIGINT) AS n,
         avg(x) AS mean_objective, stddev_samp(x) AS sd_objective,
         avg(y) AS mean_subjective, stddev_samp(y) AS sd_subjective,
         count(*) FILTER (WHERE x IS NULL OR y IS NULL) AS bad,
         regr_sxy(y, x) AS sxy, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy
  FROM p GROUP BY occupation_code
), r AS (
  SELECT *, CASE WHEN bad = 0 AND n >= 2 AND sxx > 0 AND syy > 0
                 THEN greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END AS r
  FROM g
)
SELECT occupation_code, n, mean_objective, sd_objective, mean_subjective, sd_subjective, r,
       CASE WHEN n > 2 THEN sqrt((1 - r * r) / (n - 2)) END AS se
FROM r
