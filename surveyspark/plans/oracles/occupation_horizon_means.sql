-- Tasks, scored tasks and mean numeric first score per occupation code and horizon.
WITH f AS (
  SELECT task_id, task, horizon, arg_min(score, (logged_at, entry_id)) AS score
  FROM task_score_log
  WHERE task_id IS NOT NULL AND task IS NOT NULL AND horizon IS NOT NULL AND score IS NOT NULL
  GROUP BY 1, 2, 3
), h AS (SELECT * FROM (VALUES ('1 year'), ('5 years'), ('10 years'), ('20 years')) AS h(horizon)),
v AS (
  SELECT t.occupation_code, h.horizon,
         CAST(NULLIF(regexp_extract(f.score, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS s
  FROM task_statements t CROSS JOIN h
  LEFT JOIN f ON f.task_id = t.task_id AND f.task = t.task AND f.horizon = h.horizon
)
SELECT occupation_code, horizon, CAST(count(*) AS BIGINT) AS tasks, CAST(count(s) AS BIGINT) AS scored,
       avg(s) AS mean_score
FROM v GROUP BY 1, 2
