-- Failure rate per worker host (trimmed, lower case).
WITH cur AS (
  SELECT * FROM task_attempts
  QUALIFY row_number() OVER (PARTITION BY dag_id, run_id, task_id, map_index, try_number
                             ORDER BY recorded_at DESC, ti_event_id DESC) = 1
), h AS (SELECT lower(trim(hostname, E' \t\r\n')) AS host, state FROM cur)
SELECT host, count(*) AS n_attempts, count(*) FILTER (WHERE state IN ('failed', 'up_for_retry')) AS n_failed,
       (count(*) FILTER (WHERE state IN ('failed', 'up_for_retry'))) / count(*) AS failure_rate
FROM h WHERE host IS NOT NULL AND host <> '' GROUP BY 1
