-- Heartbeat silences over the job type's threshold, including one open at 2025-12-01.
WITH t AS (SELECT DISTINCT job_id, job_type, ts FROM heartbeats),
g AS (
  SELECT job_id, job_type, ts AS gap_start, lead(ts) OVER (PARTITION BY job_id ORDER BY ts) AS gap_end,
         CASE job_type WHEN 'task_runner' THEN 300 WHEN 'scheduler' THEN 30 WHEN 'triggerer' THEN 30 ELSE 300 END AS lim
  FROM t
)
SELECT job_id, job_type, gap_start, gap_end,
       (epoch_us(coalesce(gap_end, TIMESTAMPTZ '2025-12-01 00:00:00+00')) - epoch_us(gap_start)) / 1e6 AS gap_s
FROM g WHERE (epoch_us(coalesce(gap_end, TIMESTAMPTZ '2025-12-01 00:00:00+00')) - epoch_us(gap_start)) / 1e6 > lim
