-- The 25 newest runs of each pipeline.
WITH runs AS (SELECT * FROM dag_runs QUALIFY row_number() OVER (PARTITION BY run_key ORDER BY run_key) = 1)
SELECT run_key, dag_id, run_id, run_type, logical_date, data_interval_start, data_interval_end, state, queued_at,
       start_date, end_date, external_trigger, conf
FROM runs QUALIFY row_number() OVER (PARTITION BY dag_id ORDER BY logical_date DESC, run_key DESC) <= 25
