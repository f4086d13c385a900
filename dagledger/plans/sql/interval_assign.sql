-- Daily UTC interval of each started attempt, last seven days before 2025-12-01.
WITH cur AS (
  SELECT * FROM task_attempts
  QUALIFY row_number() OVER (PARTITION BY dag_id, run_id, task_id, map_index, try_number
                             ORDER BY recorded_at DESC, ti_event_id DESC) = 1
)
SELECT dag_id, run_id, task_id, map_index, try_number, start_date,
       date_trunc('day', start_date) AS interval_start, date_trunc('day', start_date) + INTERVAL 1 DAY AS interval_end
FROM cur WHERE start_date IS NOT NULL
  AND date_trunc('day', start_date) >= TIMESTAMPTZ '2025-11-24 00:00:00+00'
  AND date_trunc('day', start_date) < TIMESTAMPTZ '2025-12-01 00:00:00+00'
