-- Finished daily intervals of '@daily' pipelines with no successful run.
WITH runs AS (SELECT * FROM dag_runs QUALIFY row_number() OVER (PARTITION BY run_key ORDER BY run_key) = 1), d AS (
  SELECT dag_id, coalesce(catchup, true) AS catchup,
         greatest(start_date, TIMESTAMPTZ '2025-09-01 00:00:00+00') AS fl
  FROM dags WHERE schedule = '@daily'
), b AS (
  SELECT dag_id, catchup,
         CASE WHEN date_trunc('day', fl) = fl THEN fl ELSE date_trunc('day', fl) + INTERVAL 1 DAY END AS first_d,
         TIMESTAMPTZ '2025-11-30 00:00:00+00' AS last_d
  FROM d
), e AS (
  SELECT dag_id, unnest(generate_series(CASE WHEN catchup THEN first_d ELSE last_d END, last_d, INTERVAL 1 DAY)) AS interval_start
  FROM b WHERE first_d <= last_d
)
SELECT dag_id, interval_start, interval_start + INTERVAL 1 DAY AS interval_end FROM e
WHERE NOT EXISTS (SELECT 1 FROM runs r WHERE r.dag_id = e.dag_id AND r.data_interval_start = e.interval_start AND r.state = 'success')
