-- Requirement lines of every manifest: comments removed, blanks and options skipped, names normalised.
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
)
SELECT manifest_id, CAST(line_no AS INTEGER) AS line_no,
       regexp_replace(lower(m.name), '[-_.]+', '-', 'g') AS name,
       list_sort(list_filter(list_transform(string_split(m.extras, ','), lambda e: lower(trim(e))), lambda e: e <> '')) AS extras,
       nullif(m.op, '') AS op,
       CASE WHEN m.op <> '' THEN m.version END AS version,
       nullif(trim(m.marker), '') AS marker
FROM kept
