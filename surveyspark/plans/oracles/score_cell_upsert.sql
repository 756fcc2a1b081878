-- Current score per task and horizon: first logged row wins; runs counts the runs that scored the cell.
SELECT task_id, horizon, arg_min(task, (logged_at, entry_id)) AS task,
       arg_min(score, (logged_at, entry_id)) AS score, arg_min(entry_id, (logged_at, entry_id)) AS entry_id,
       CAST(count(DISTINCT run_id) AS INTEGER) AS runs
FROM task_score_log WHERE task_id IS NOT NULL AND score IS NOT NULL
GROUP BY task_id, horizon
