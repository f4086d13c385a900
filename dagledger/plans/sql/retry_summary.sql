-- Per task instance: tries, first successful try, final state, retry budget of 2 exhausted.
WITH cur AS (
  SELECT * FROM task_attempts
  QUALIFY row_number() OVER (PARTITION BY dag_id, run_id, task_id, map_index, try_number
                             ORDER BY recorded_at DESC, ti_event_id DESC) = 1
)
SELECT dag_id, run_id, task_id, map_index, count(DISTINCT try_number) AS n_tries,
       min(try_number) FILTER (WHERE state = 'success') AS first_success_try,
       arg_max({'v': state}, try_number).v AS final_state,
       max(try_number) >= 3 AND coalesce(arg_max({'v': state}, try_number).v <> 'success', true) AS budget_exhausted
FROM cur WHERE try_number >= 1
GROUP BY 1, 2, 3, 4
