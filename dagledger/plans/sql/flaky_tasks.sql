-- Tasks whose instances fail and then succeed on a retry.
WITH cur AS (
  SELECT * FROM task_attempts
  QUALIFY row_number() OVER (PARTITION BY dag_id, run_id, task_id, map_index, try_number
                             ORDER BY recorded_at DESC, ti_event_id DESC) = 1
), inst AS (
  SELECT dag_id, task_id, arg_max({'v': state}, try_number).v AS fs,
         count(*) FILTER (WHERE state IN ('failed', 'up_for_retry')) AS nf
  FROM cur GROUP BY dag_id, run_id, task_id, map_index
)
SELECT dag_id, task_id, count(*) FILTER (WHERE fs = 'success') AS n_instances,
       count(*) FILTER (WHERE fs = 'success' AND nf > 0) AS n_flaky,
       (count(*) FILTER (WHERE fs = 'success' AND nf > 0)) / (count(*) FILTER (WHERE fs = 'success')) AS flaky_share
FROM inst GROUP BY 1, 2 HAVING count(*) FILTER (WHERE fs = 'success' AND nf > 0) >= 1
