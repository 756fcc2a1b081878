-- Per horizon, correlation across respondents of the perceived rating with the mean model score of their occupation.
WITH r AS (
  SELECT occupation_code, subjective,
         row_number() OVER (PARTITION BY respondent_id
                            ORDER BY received_at DESC NULLS LAST, submitted_at DESC NULLS LAST,
                                     occupation_code DESC NULLS LAST, subjective DESC NULLS LAST) AS rn
  FROM survey_responses
), y AS (
  SELECT occupation_code,
         CAST(NULLIF(regexp_extract(subjective, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS y
  FROM r WHERE rn = 1 AND occupation_code IS NOT NULL
), f AS (
  SELECT task_id, task, horizon, arg_min(score, (logged_at, entry_id)) AS score
  FROM task_score_log
  WHERE task_id IS NOT NULL AND task IS NOT NULL AND horizon IS NOT NULL AND score IS NOT NULL
  GROUP BY 1, 2, 3
), h AS (SELECT * FROM (VALUES (1, '1 year'), (2, '5 years'), (3, '10 years'), (4, '20 years')) AS h(horizon_order, horizon)),
v AS (
  SELECT t.occupation_code, h.horizon_order, h.horizon,
         CAST(NULLIF(regexp_extract(f.score, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS s
  FROM task_statements t CROSS JOIN h
  LEFT JOIN f ON f.task_id = t.task_id AND f.task = t.task AND f.horizon = h.horizon
), means AS (
  SELECT occupation_code, horizon_order, horizon, avg(s) AS x FROM v GROUP BY 1, 2, 3
), occ AS (SELECT DISTINCT occupation_code FROM occupations),
pairs AS (
  SELECT m.horizon_order, m.horizon, y.occupation_code, m.x, y.y
  FROM y JOIN occ ON occ.occupation_code = y.occupation_code
  JOIN means m ON m.occupation_code = y.occupation_code
  WHERE y.y IS NOT NULL AND m.x IS NOT NULL AND NOT isnan(m.x)
), agg AS (
  SELECT horizon_order, horizon, count(DISTINCT occupation_code) AS occupations, count(*) AS n,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0
              THEN greatest(-1.0, least(1.0, corr(x, y))) END AS r
  FROM pairs GROUP BY 1, 2
)
SELECT CAST(horizon_order AS INTEGER) AS horizon_order, horizon, CAST(occupations AS BIGINT) AS occupations,
       CAST(n AS BIGINT) AS n, r,
       CASE WHEN n > 2 THEN sqrt((1 - r * r) / (n - 2)) END AS se,
       r - CASE WHEN n > 2 THEN sqrt((1 - r * r) / (n - 2)) END AS lower,
       r + CASE WHEN n > 2 THEN sqrt((1 - r * r) / (n - 2)) END AS upper
FROM agg
