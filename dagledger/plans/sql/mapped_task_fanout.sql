-- Per mapped task in a run: indexes, and how they ended.
WITH cur AS (
  SELECT * FROM task_attempts
  QUALIFY row_number() OVER (PARTITION BY dag_id, run_id, task_id, map_index, try_number
                             ORDER BY recorded_at DESC, ti_event_id DESC) = 1
), idx AS (
  SELECT dag_id, run_id, task_id, map_index, arg_max({'v': state}, try_number).v AS fs
  FROM cur WHERE map_index >= 0 GROUP BY 1, 2, 3, 4
)
SELECT dag_id, run_id, task_id, count(*) AS n_indexes, count(*) FILTER (WHERE fs = 'success') AS n_success,
       count(*) FILTER (WHERE fs = 'failed') AS n_failed, max(map_index) AS max_index
FROM idx GROUP BY 1, 2, 3
