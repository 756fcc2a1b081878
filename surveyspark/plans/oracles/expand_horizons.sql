-- One scoring request per task and horizon.
SELECT t.task_id, t.task, h.horizon, h.horizon_order
FROM task_statements t
CROSS JOIN (VALUES ('1 year', 1), ('5 years', 2), ('10 years', 3), ('20 years', 4)) AS h(horizon, horizon_order)
