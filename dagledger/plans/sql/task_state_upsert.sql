-- Current state of every attempt: the version with the greatest recorded_at, then ti_event_id.
WITH cur AS (
  SELECT * FROM task_attempts
  QUALIFY row_number() OVER (PARTITION BY dag_id, run_id, task_id, map_index, try_number
                             ORDER BY recorded_at DESC, ti_event_id DESC) = 1
)
SELECT dag_id, run_id, task_id, map_index, try_number, ti_event_id, state, operator, pool, hostname,
       job_id, queued_at, start_date, end_date, duration, recorded_at
FROM cur
