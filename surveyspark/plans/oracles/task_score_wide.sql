-- First logged score text per task, task text and horizon, one column per horizon.
WITH l AS (
  SELECT * FROM task_score_log
  WHERE task_id IS NOT NULL AND task IS NOT NULL AND horizon IS NOT NULL AND score IS NOT NULL
), f AS (
  SELECT task_id, task, horizon, arg_min(score, (logged_at, entry_id)) AS score
  FROM l GROUP BY task_id, task, horizon
)
SELECT task_id, task,
       max(score) FILTER (WHERE horizon = '1 year') AS score_1_year,
       max(score) FILTER (WHERE horizon = '5 years') AS score_5_years,
       max(score) FILTER (WHERE horizon = '10 years') AS score_10_years,
       max(score) FILTER (WHERE horizon = '20 years') AS score_20_years
FROM f GROUP BY task_id, task
HAVING count(*) FILTER (WHERE horizon IN ('1 year', '5 years', '10 years', '20 years')) > 0
