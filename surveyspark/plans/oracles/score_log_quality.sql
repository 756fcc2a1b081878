-- Per horizon: rows, cells, repeated cells and score classes of the task score log.
WITH l AS (
  SELECT horizon, task_id, task,
         CASE WHEN score = '-1' THEN 'failed'
              WHEN NOT regexp_matches(score, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$') THEN 'non_numeric'
              WHEN CAST(regexp_extract(score, '^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) BETWEEN 1 AND 7 THEN 'numeric'
              ELSE 'out_of_range' END AS cls
  FROM task_score_log
), c AS (
  SELECT horizon, task_id, task, count(*) AS n FROM l
  WHERE task_id IS NOT NULL AND task IS NOT NULL GROUP BY 1, 2, 3
)
SELECT l.horizon, CAST(count(*) AS BIGINT) AS rows,
       (SELECT CAST(count(*) AS BIGINT) FROM c WHERE c.horizon = l.horizon) AS cells,
       (SELECT CAST(count(*) AS BIGINT) FROM c WHERE c.horizon = l.horizon AND n > 1) AS repeated_cells,
       CAST(count(*) FILTER (WHERE cls = 'numeric') AS BIGINT) AS numeric,
       CAST(count(*) FILTER (WHERE cls = 'out_of_range') AS BIGINT) AS out_of_range,
       CAST(count(*) FILTER (WHERE cls = 'failed') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE cls = 'non_numeric') AS BIGINT) AS non_numeric
FROM l GROUP BY l.horizon
