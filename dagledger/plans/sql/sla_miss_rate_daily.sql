-- Per pipeline and UTC day of the deadline: decided task instances with a deadline, misses, miss rate.
WITH cur AS (
  SELECT * FROM task_attempts
  QUALIFY row_number() OVER (PARTITION BY dag_id, run_id, task_id, map_index, try_number
                             ORDER BY recorded_at DESC, ti_event_id DESC) = 1
), runs AS (SELECT * FROM dag_runs QUALIFY row_number() OVER (PARTITION BY run_key ORDER BY run_key) = 1),
run AS (SELECT dag_id, run_id, arg_max(data_interval_end, run_key) AS die FROM runs GROUP BY 1, 2),
dl AS (SELECT run.dag_id, run_id, die + to_seconds(sla_seconds) AS deadline FROM run JOIN dags USING (dag_id) WHERE sla_seconds IS NOT NULL),
fs AS (SELECT dag_id, run_id, task_id, map_index, min(end_date) FILTER (WHERE state = 'success') AS first_success_at
       FROM cur GROUP BY 1, 2, 3, 4),
d AS (
  SELECT fs.dag_id, deadline, first_success_at FROM fs JOIN dl USING (dag_id, run_id)
  WHERE first_success_at IS NOT NULL OR deadline < TIMESTAMPTZ '2025-12-01 00:00:00+00'
)
SELECT dag_id, CAST(deadline AS DATE) AS deadline_day, count(*) AS n_instances,
       count(*) FILTER (WHERE first_success_at IS NULL OR first_success_at > deadline) AS n_missed,
       (count(*) FILTER (WHERE first_success_at IS NULL OR first_success_at > deadline)) / count(*) AS miss_rate
FROM d GROUP BY 1, 2
