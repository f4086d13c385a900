-- Task instances whose first success came after the deadline or has not come by 2025-12-01.
WITH cur AS (
  SELECT * FROM task_attempts
  QUALIFY row_number() OVER (PARTITION BY dag_id, run_id, task_id, map_index, try_number
                             ORDER BY recorded_at DESC, ti_event_id DESC) = 1
), runs AS (SELECT * FROM dag_runs QUALIFY row_number() OVER (PARTITION BY run_key ORDER BY run_key) = 1),
run AS (SELECT dag_id, run_id, arg_max(data_interval_end, run_key) AS die FROM runs GROUP BY 1, 2),
dl AS (SELECT run.dag_id, run_id, die + to_seconds(sla_seconds) AS deadline FROM run JOIN dags USING (dag_id) WHERE sla_seconds IS NOT NULL),
fs AS (SELECT dag_id, run_id, task_id, map_index, min(end_date) FILTER (WHERE state = 'success') AS first_success_at
       FROM cur GROUP BY 1, 2, 3, 4)
SELECT fs.dag_id, fs.run_id, task_id, map_index, deadline, first_success_at
FROM fs JOIN dl USING (dag_id, run_id)
WHERE first_success_at > deadline OR (first_success_at IS NULL AND deadline < TIMESTAMPTZ '2025-12-01 00:00:00+00')
