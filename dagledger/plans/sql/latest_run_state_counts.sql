-- Task instances by final state in each pipeline's latest run.
WITH cur AS (
  SELECT * FROM task_attempts
  QUALIFY row_number() OVER (PARTITION BY dag_id, run_id, task_id, map_index, try_number
                             ORDER BY recorded_at DESC, ti_event_id DESC) = 1
), runs AS (SELECT * FROM dag_runs QUALIFY row_number() OVER (PARTITION BY run_key ORDER BY run_key) = 1),
latest AS (SELECT dag_id, arg_max(run_id, (logical_date, run_key)) AS run_id FROM runs GROUP BY 1),
inst AS (SELECT dag_id, run_id, arg_max({'v': state}, try_number).v AS fs FROM cur GROUP BY dag_id, run_id, task_id, map_index)
SELECT l.dag_id, l.run_id,
       count(*) FILTER (WHERE fs = 'success') AS n_success, count(*) FILTER (WHERE fs = 'failed') AS n_failed,
       count(*) FILTER (WHERE fs = 'upstream_failed') AS n_upstream_failed, count(*) FILTER (WHERE fs = 'skipped') AS n_skipped,
       count(*) FILTER (WHERE fs = 'running') AS n_running,
       count(i.run_id) FILTER (WHERE fs IS NULL OR fs NOT IN ('success', 'failed', 'upstream_failed', 'skipped', 'running')) AS n_other
FROM latest l LEFT JOIN inst i ON i.dag_id = l.dag_id AND i.run_id = l.run_id
GROUP BY 1, 2
