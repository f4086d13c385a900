-- Running attempts whose job stopped heartbeating more than 300 s before 2025-12-01.
WITH cur AS (
  SELECT * FROM task_attempts
  QUALIFY row_number() OVER (PARTITION BY dag_id, run_id, task_id, map_index, try_number
                             ORDER BY recorded_at DESC, ti_event_id DESC) = 1
), mx AS (SELECT dag_id, run_id, task_id, map_index, max(try_number) AS mt FROM cur GROUP BY 1, 2, 3, 4),
lb AS (SELECT job_id, max(ts) AS last_beat_at FROM heartbeats GROUP BY 1)
SELECT c.dag_id, c.run_id, c.task_id, c.map_index, c.try_number, c.job_id, lb.last_beat_at
FROM cur c JOIN mx ON mx.dag_id = c.dag_id AND mx.run_id = c.run_id AND mx.task_id = c.task_id
                   AND mx.map_index = c.map_index AND mx.mt = c.try_number
LEFT JOIN lb ON lb.job_id = c.job_id
WHERE c.state = 'running' AND c.end_date IS NULL AND c.job_id IS NOT NULL
  AND (lb.last_beat_at IS NULL OR lb.last_beat_at < TIMESTAMPTZ '2025-12-01 00:00:00+00' - INTERVAL 300 SECOND)
