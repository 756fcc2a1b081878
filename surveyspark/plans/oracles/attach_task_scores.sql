-- Task statements with their first logged score text per horizon (NULL where unscored).
WITH f AS (
  SELECT task_id, task, horizon, arg_min(score, (logged_at, entry_id)) AS score
  FROM task_score_log
  WHERE task_id IS NOT NULL AND task IS NOT NULL AND horizon IS NOT NULL AND score IS NOT NULL
  GROUP BY 1, 2, 3
), w AS (
  SELECT task_id, task,
         max(score) FILTER (WHERE horizon = '1 year') AS score_1_year,
         max(score) FILTER (WHERE horizon = '5 years') AS score_5_years,
         max(score) FILTER (WHERE horizon = '10 years') AS score_10_years,
         max(score) FILTER (WHERE horizon = '20 years') AS score_20_years
  FROM f GROUP BY 1, 2
)
SELECT t.task_id, t.occupation_code, t.title, t.task, w.score_1_year, w.score_5_years,
       w.score_10_years, w.score_20_years
FROM task_statements t LEFT JOIN w ON w.task_id = t.task_id AND w.task = t.task
