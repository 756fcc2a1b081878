-- Mean numeric first-logged task score per occupation code, title and horizon.
WITH l AS (
  SELECT * FROM task_score_log
  WHERE task_id IS NOT NULL AND task IS NOT NULL AND horizon IS NOT NULL AND score IS NOT NULL
), f AS (
  SELECT task_id, task, horizon, arg_min(score, (logged_at, entry_id)) AS score
  FROM l GROUP BY task_id, task, horizon
), n AS (
  SELECT task_id, task, horizon,
         CASE WHEN regexp_matches(score, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
              THEN CAST(trim(score, E' \t\n\r\f\v') AS DOUBLE) END AS v
  FROM f
)
SELECT t.occupation_code, t.title,
       avg(n.v) FILTER (WHERE n.horizon = '1 year') AS score_1_year,
       avg(n.v) FILTER (WHERE n.horizon = '5 years') AS score_5_years,
       avg(n.v) FILTER (WHERE n.horizon = '10 years') AS score_10_years,
       avg(n.v) FILTER (WHERE n.horizon = '20 years') AS score_20_years
FROM task_statements t LEFT JOIN n ON n.task_id = t.task_id AND n.task = t.task
GROUP BY t.occupation_code, t.title
