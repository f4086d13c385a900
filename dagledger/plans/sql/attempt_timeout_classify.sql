-- Timeout labels of current attempts (600 s queue limit, 300 s run limit, strictly above).
WITH cur AS (
  SELECT * FROM task_attempts
  QUALIFY row_number() OVER (PARTITION BY dag_id, run_id, task_id, map_index, try_number
                             ORDER BY recorded_at DESC, ti_event_id DESC) = 1
)
SELECT dag_id, run_id, task_id, map_index, try_number,
       CASE WHEN (epoch_us(start_date) - epoch_us(queued_at)) / 1e6 > 600 THEN 'queue_timeout'
            WHEN (epoch_us(end_date) - epoch_us(start_date)) / 1e6 > 300 THEN 'run_timeout'
            WHEN state IN ('failed', 'up_for_retry') THEN 'failed'
            WHEN end_date IS NOT NULL THEN 'finished'
            ELSE 'unfinished' END AS label,
       (epoch_us(start_date) - epoch_us(queued_at)) / 1e6 AS queue_wait_s,
       (epoch_us(end_date) - epoch_us(start_date)) / 1e6 AS run_s
FROM cur
