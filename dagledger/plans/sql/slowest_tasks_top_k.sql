-- The five longest successful attempts of each pipeline.
WITH cur AS (
  SELECT * FROM task_attempts
  QUALIFY row_number() OVER (PARTITION BY dag_id, run_id, task_id, map_index, try_number
                             ORDER BY recorded_at DESC, ti_event_id DESC) = 1
)
SELECT dag_id, run_id, task_id, map_index, try_number, rank, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY dag_id ORDER BY duration DESC, ti_event_id) AS rank
  FROM cur WHERE state = 'success' AND duration IS NOT NULL
) WHERE rank <= 5
