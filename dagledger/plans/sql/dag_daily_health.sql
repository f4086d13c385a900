-- Daily health per pipeline: runs by outcome and failed task instances.
WITH cur AS (
  SELECT * FROM task_attempts
  QUALIFY row_number() OVER (PARTITION BY dag_id, run_id, task_id, map_index, try_number
                             ORDER BY recorded_at DESC, ti_event_id DESC) = 1
), runs AS (SELECT * FROM dag_runs QUALIFY row_number() OVER (PARTITION BY run_key ORDER BY run_key) = 1),
inst AS (SELECT dag_id, run_id, arg_max({'v': state}, try_number).v AS fs FROM cur GROUP BY dag_id, run_id, task_id, map_index),
failed AS (SELECT dag_id, run_id, count(*) AS n FROM inst WHERE fs = 'failed' GROUP BY 1, 2),
days AS (SELECT DISTINCT dag_id, run_id, CAST(logical_date AS DATE) AS run_day FROM runs),
ft AS (SELECT dag_id, run_day, sum(n) AS n FROM days JOIN failed USING (dag_id, run_id) GROUP BY 1, 2)
SELECT r.dag_id, CAST(r.logical_date AS DATE) AS run_day, count(*) AS n_runs,
       count(*) FILTER (WHERE r.state = 'success') AS n_success, count(*) FILTER (WHERE r.state = 'failed') AS n_failed,
       CAST(coalesce(any_value(ft.n), 0) AS BIGINT) AS n_failed_tasks
FROM runs r LEFT JOIN ft ON ft.dag_id = r.dag_id AND ft.run_day = CAST(r.logical_date AS DATE)
GROUP BY 1, 2
