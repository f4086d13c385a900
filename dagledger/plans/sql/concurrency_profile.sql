-- Peak overlap of [start, end) per pool and overall, first peak instant, seconds above 200 (pool) / 150 (overall).
WITH cur AS (
  SELECT * FROM task_attempts
  QUALIFY row_number() OVER (PARTITION BY dag_id, run_id, task_id, map_index, try_number
                             ORDER BY recorded_at DESC, ti_event_id DESC) = 1
), spans AS (
  SELECT pool, start_date AS s, end_date AS e FROM cur
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date > start_date
), ev AS (
  SELECT pool AS scope, false AS overall, s AS t, 1 AS d FROM spans
  UNION ALL SELECT pool, false, e, -1 FROM spans
  UNION ALL SELECT NULL, true, s, 1 FROM spans
  UNION ALL SELECT NULL, true, e, -1 FROM spans
), net AS (
  SELECT scope, overall, t, sum(d) AS d FROM ev GROUP BY scope, overall, t
), lv AS (
  SELECT *, sum(d) OVER (PARTITION BY scope, overall ORDER BY t ROWS UNBOUNDED PRECEDING) AS level,
         lead(t) OVER (PARTITION BY scope, overall ORDER BY t) AS next_t
  FROM net
)
SELECT scope AS pool, max(level) AS peak, arg_max(t, (level, -epoch_us(t))) AS first_peak_at,
       coalesce(sum((epoch_us(next_t) - epoch_us(t)) / 1e6)
                FILTER (WHERE level > CASE WHEN overall THEN 150 ELSE 200 END), 0) AS seconds_above
FROM lv GROUP BY scope, overall
