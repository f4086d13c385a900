-- Naming rules each run_id breaks.
WITH runs AS (SELECT * FROM dag_runs QUALIFY row_number() OVER (PARTITION BY run_key ORDER BY run_key) = 1)
SELECT run_key, run_id,
       list_filter([CASE WHEN NOT coalesce(regexp_full_match(run_id, '[A-Za-z0-9_.~:+-]+'), false) THEN 'allowed_chars' END,
                    CASE WHEN NOT coalesce(starts_with(run_id, run_type || '__'), false) THEN 'type_prefix' END],
                   lambda x: x IS NOT NULL) AS broken
FROM runs
