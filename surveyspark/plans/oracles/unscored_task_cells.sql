-- Task and horizon cells without any row in the task score log.
SELECT t.task_id, h.horizon
FROM task_statements t
CROSS JOIN (VALUES ('1 year'), ('5 years'), ('10 years'), ('20 years')) AS h(horizon)
WHERE NOT EXISTS (
  SELECT 1 FROM task_score_log l WHERE l.task_id = t.task_id AND l.horizon = h.horizon)
