-- Runs beyond the 25 newest of their pipeline, and how many attempts and logs go with each run.
WITH runs AS (
  SELECT DISTINCT run_key, dag_id, run_id, logical_date FROM dag_runs
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dag_id ORDER BY logical_date DESC, run_key DESC) > 25 AS archived,
         row_number() OVER (PARTITION BY dag_id, run_id ORDER BY logical_date DESC, run_key DESC) = 1 AS leads
  FROM runs
), attempts AS (
  SELECT dag_id, run_id, count(DISTINCT ti_event_id) AS n FROM task_attempts GROUP BY ALL
), logs AS (
  SELECT run_key, count(DISTINCT log_id) AS n
  FROM ranked JOIN task_logs ON starts_with(path, 'dag_id=' || dag_id || '/run_id=' || run_id || '/') GROUP BY ALL
)
SELECT r.run_key, r.dag_id, r.run_id, archived,
       CASE WHEN leads THEN coalesce(a.n, 0) ELSE 0 END AS n_attempts, CASE WHEN leads THEN coalesce(l.n, 0) ELSE 0 END AS n_logs
FROM ranked r LEFT JOIN attempts a ON a.dag_id = r.dag_id AND a.run_id = r.run_id LEFT JOIN logs l ON l.run_key = r.run_key
