-- Per pipeline: delay of scheduled runs after their interval's end.
WITH runs AS (SELECT * FROM dag_runs QUALIFY row_number() OVER (PARTITION BY run_key ORDER BY run_key) = 1), s AS (
  SELECT dag_id, (epoch_us(start_date) - epoch_us(data_interval_end)) / 1e6 AS d
  FROM runs WHERE run_type = 'scheduled' AND start_date IS NOT NULL
)
SELECT dag_id, count(*) AS n_runs, avg(d) AS mean_delay_s, max(d) AS max_delay_s, quantile_cont(d, 0.5) AS p50_delay_s
FROM s GROUP BY 1
