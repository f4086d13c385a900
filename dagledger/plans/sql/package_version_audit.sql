-- Per environment: pinned versions of its latest requirements manifest against its latest freeze manifest.
WITH lines AS (
  SELECT manifest_id, generate_subscripts(string_split(text, chr(10)), 1) AS line_no,
         unnest(string_split(text, chr(10))) AS raw
  FROM manifests
), clean AS (
  SELECT manifest_id, line_no, trim(regexp_replace(regexp_replace(raw, '\r$', ''), '(^|\s)#.*$', '')) AS l
  FROM lines
), kept AS (
  SELECT manifest_id, line_no,
         regexp_extract(l, '^([A-Za-z0-9](?:[A-Za-z0-9._-]*[A-Za-z0-9])?)\s*(?:\[([^\]]*)\])?\s*(?:(===|==|~=|!=|>=|<=|>|<)\s*([^;\s]+))?\s*(?:;\s*(.*))?$',
                        ['name', 'extras', 'op', 'version', 'marker']) AS m
  FROM clean
  WHERE l <> '' AND NOT starts_with(l, '-')
    AND regexp_matches(l, '^([A-Za-z0-9](?:[A-Za-z0-9._-]*[A-Za-z0-9])?)\s*(?:\[([^\]]*)\])?\s*(?:(===|==|~=|!=|>=|<=|>|<)\s*([^;\s]+))?\s*(?:;\s*(.*))?$')
), parsed AS (
  SELECT manifest_id, CAST(line_no AS INTEGER) AS line_no,
       regexp_replace(lower(m.name), '[-_.]+', '-', 'g') AS name,
       list_sort(list_filter(list_transform(string_split(m.extras, ','), lambda e: lower(trim(e))), lambda e: e <> '')) AS extras,
       nullif(m.op, '') AS op,
       CASE WHEN m.op <> '' THEN m.version END AS version,
       nullif(trim(m.marker), '') AS marker
FROM kept
),
latest AS (
  SELECT env_name, kind, arg_max(manifest_id, (uploaded_at, manifest_id)) AS mid
  FROM manifests WHERE env_name IS NOT NULL AND kind IN ('requirements', 'freeze') GROUP BY 1, 2
), pins AS (
  SELECT l.env_name, l.kind, p.name, arg_max(p.version, p.line_no) AS version
  FROM parsed p JOIN latest l ON p.manifest_id = l.mid WHERE p.op = '==' GROUP BY 1, 2, 3
), expected AS (SELECT * FROM pins WHERE kind = 'requirements'), installed AS (SELECT * FROM pins WHERE kind = 'freeze')
SELECT e.env_name, e.name AS package, e.version AS expected_version, i.version AS installed_version,
       CASE WHEN i.version IS NULL THEN 'missing' WHEN i.version = e.version THEN 'ok' ELSE 'mismatch' END AS status,
       array_to_string(string_split(e.version, '.')[1:2], '.') = array_to_string(string_split(i.version, '.')[1:2], '.') AS minor_match
FROM expected e LEFT JOIN installed i ON i.env_name = e.env_name AND i.name = e.name
