-- Per pool and UTC day of queued_at: started attempts, waits over 600 s, longest wait.
WITH cur AS (
  SELECT * FROM task_attempts
  QUALIFY row_number() OVER (PARTITION BY dag_id, run_id, task_id, map_index, try_number
                             ORDER BY recorded_at DESC, ti_event_id DESC) = 1
)
SELECT pool, CAST(queued_at AS DATE) AS queued_day, count(*) AS n_started,
       count(*) FILTER (WHERE (epoch_us(start_date) - epoch_us(queued_at)) / 1e6 > 600) AS n_over,
       max((epoch_us(start_date) - epoch_us(queued_at)) / 1e6) AS max_wait_s
FROM cur WHERE queued_at IS NOT NULL AND start_date IS NOT NULL
GROUP BY 1, 2
