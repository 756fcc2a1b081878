-- Per horizon, correlation across occupations of familiarity with the mean numeric first task score.
WITH f AS (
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
  SELECT occupation_code, horizon_order, horizon, avg(s) AS objective FROM v GROUP BY 1, 2, 3
), fam AS ({{familiarity_scores}}),
pairs AS (
  SELECT m.horizon_order, m.horizon, fam.score AS familiarity, m.objective
  FROM fam JOIN means m ON m.occupation_code = fam.occupation_code
  WHERE fam.score IS NOT NULL AND m.objective IS NOT NULL
    AND NOT isnan(fam.score) AND NOT isnan(m.objective)
), agg AS (
  SELECT horizon_order, horizon, count(*) AS n,
         CASE WHEN count(*) >= 2 AND var_pop(familiarity) > 0 AND var_pop(objective) > 0
              THEN greatest(-1.0, least(1.0, corr(familiarity, objective))) END AS r
  FROM pairs GROUP BY 1, 2
)
SELECT CAST(horizon_order AS INTEGER) AS horizon_order, horizon, CAST(n AS BIGINT) AS n, r,
       CASE WHEN n > 2 THEN sqrt((1 - r * r) / (n - 2)) END AS se,
       r - CASE WHEN n > 2 THEN sqrt((1 - r * r) / (n - 2)) END AS lower,
       r + CASE WHEN n > 2 THEN sqrt((1 - r * r) / (n - 2)) END AS upper
FROM agg
