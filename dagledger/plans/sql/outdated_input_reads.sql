-- Tasks that read a dataset before another task refreshed it for the same interval.
WITH cur AS (
  SELECT * FROM task_attempts
  QUALIFY row_number() OVER (PARTITION BY dag_id, run_id, task_id, map_index, try_number ORDER BY recorded_at DESC, ti_event_id DESC) = 1
), run AS (
  SELECT dag_id, run_id, max_by((data_interval_start, data_interval_end), run_key) AS span FROM dag_runs GROUP BY ALL
), ok AS (
  SELECT * FROM cur JOIN run USING (dag_id, run_id) WHERE state = 'success'
), builds AS (
  SELECT dst_id AS dataset_id, span, dag_id, task_id, max(end_date) AS built_at
  FROM ok JOIN (SELECT DISTINCT dag_id, task_id, dst_id FROM lineage_edges) USING (dag_id, task_id) GROUP BY ALL
), reads AS (
  SELECT src_id AS dataset_id, span, dag_id, run_id, task_id, min(start_date) AS read_at
  FROM ok JOIN (SELECT DISTINCT dag_id, task_id, src_id FROM lineage_edges) USING (dag_id, task_id) GROUP BY ALL
)
SELECT r.dag_id, r.run_id, r.task_id, r.dataset_id, r.read_at, max(b.built_at) AS refreshed_at
FROM reads r JOIN builds b ON b.dataset_id = r.dataset_id AND b.span = r.span AND (b.dag_id, b.task_id) <> (r.dag_id, r.task_id)
GROUP BY ALL HAVING max(b.built_at) > r.read_at
