-- Summary of coerced age (0 as missing) with linearly interpolated quartiles.
WITH a AS (
  SELECT NULLIF(CAST(NULLIF(regexp_extract(age, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE), 0) AS age FROM survey_responses
)
SELECT CAST(count(age) AS BIGINT) AS count, avg(age) AS mean, stddev_samp(age) AS sd, min(age) AS min,
       quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median, quantile_cont(age, 0.75) AS q3,
       max(age) AS max
FROM a
