-- Run identities recorded more than once.
SELECT dag_id, run_id, count(*) AS n_rows, count(DISTINCT run_key) AS n_run_keys,
       count(DISTINCT (run_key, dag_id, run_id, run_type, logical_date, data_interval_start, data_interval_end, state,
                       queued_at, start_date, end_date, external_trigger, conf)) = 1 AS identical
FROM dag_runs GROUP BY 1, 2 HAVING count(*) > 1
