-- Samples whose stat name starts with an allowed family (plain, case-sensitive prefixes).
WITH m AS (
  SELECT sample_id, ts, name,
         CASE WHEN strpos(name, '.') > 0 THEN substr(name, strpos(name, '.') + 1) ELSE name END AS stat_name, kind, value
  FROM metrics
)
SELECT * FROM m WHERE list_bool_or(list_transform(
  ['backfill', 'celery', 'collect_db_dags', 'dag', 'executor', 'local', 'pool', 'previously_succeeded', 'scheduler',
   'sla', 'smart_sensor_operator', 'task', 'ti', 'triggerer', 'zombies_killed', 'operator', 'dataset', 'triggers'],
  lambda p: starts_with(stat_name, p)))
