-- Host hours of each day, shared among the owners of the pipelines that used the host within the hour.
WITH cur AS (
  SELECT * FROM task_attempts
  QUALIFY row_number() OVER (PARTITION BY dag_id, run_id, task_id, map_index, try_number ORDER BY recorded_at DESC, ti_event_id DESC) = 1
), uses AS (
  SELECT dag_id, lower(trim(hostname, E' \t\r\n\f\v')) AS host, start_date AS s, end_date AS e FROM cur WHERE end_date > start_date
), hourly AS (
  SELECT dag_id, host, h, epoch_us(least(e, h + INTERVAL 1 HOUR)) - epoch_us(greatest(s, h)) AS us
  FROM (SELECT *, unnest(generate_series(date_trunc('hour', s), e, INTERVAL 1 HOUR)) AS h FROM uses WHERE host <> '') WHERE h < e
), shares AS (
  SELECT *, us / sum(us) OVER (PARTITION BY host, h) AS share FROM hourly
)
SELECT CAST(h AS DATE) AS day, owner, sum(us) / 1e6 AS used_s, sum(share) AS host_hours
FROM shares LEFT JOIN dags USING (dag_id) GROUP BY ALL
