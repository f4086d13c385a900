-- Exact counterpart of the approximate daily distinct count (the estimate must lie within 5%).
WITH cur AS (
  SELECT * FROM task_attempts
  QUALIFY row_number() OVER (PARTITION BY dag_id, run_id, task_id, map_index, try_number
                             ORDER BY recorded_at DESC, ti_event_id DESC) = 1
)
SELECT CAST(start_date AS DATE) AS day, count(*) AS n_attempts,
       count(DISTINCT (dag_id, task_id, map_index, run_id)) AS approx_instances
FROM cur WHERE start_date IS NOT NULL GROUP BY 1
