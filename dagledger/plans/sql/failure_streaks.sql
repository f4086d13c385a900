-- Runs of at least three consecutive failed outcomes of an unmapped task.
WITH cur AS (
  SELECT * FROM task_attempts
  QUALIFY row_number() OVER (PARTITION BY dag_id, run_id, task_id, map_index, try_number
                             ORDER BY recorded_at DESC, ti_event_id DESC) = 1
), outcome AS (
  SELECT dag_id, run_id, task_id, arg_max({'v': state}, try_number).v AS st, arg_max({'v': start_date}, try_number).v AS sd
  FROM cur WHERE map_index = -1 GROUP BY 1, 2, 3
), numbered AS (
  SELECT *, sum(CASE WHEN coalesce(st = 'failed', false) THEN 0 ELSE 1 END)
              OVER (PARTITION BY dag_id, task_id ORDER BY sd, run_id ROWS UNBOUNDED PRECEDING) AS grp
  FROM outcome WHERE sd IS NOT NULL
)
SELECT dag_id, task_id, arg_min(run_id, (sd, run_id)) AS first_run_id, arg_max(run_id, (sd, run_id)) AS last_run_id,
       min(sd) AS first_start, max(sd) AS last_start, count(*) AS length
FROM numbered WHERE st = 'failed' GROUP BY dag_id, task_id, grp HAVING count(*) >= 3
