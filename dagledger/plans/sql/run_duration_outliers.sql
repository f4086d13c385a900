-- Successful runs longer than their pipeline's mean plus three population deviations.
WITH runs AS (SELECT * FROM dag_runs QUALIFY row_number() OVER (PARTITION BY run_key ORDER BY run_key) = 1), ok AS (
  SELECT run_key, dag_id, run_id, (epoch_us(end_date) - epoch_us(start_date)) / 1e6 AS duration_s
  FROM runs WHERE state = 'success' AND start_date IS NOT NULL AND end_date IS NOT NULL
), stats AS (
  SELECT dag_id, avg(duration_s) AS dag_mean_s, stddev_pop(duration_s) AS dag_std_s FROM ok GROUP BY 1 HAVING count(*) >= 10
)
SELECT run_key, dag_id, run_id, duration_s, dag_mean_s, dag_std_s
FROM ok JOIN stats USING (dag_id) WHERE duration_s > dag_mean_s + 3 * dag_std_s
