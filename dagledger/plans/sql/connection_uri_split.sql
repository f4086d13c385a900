-- Host and port from the authority of each stored URI (text after the last '@', split at the first ':').
WITH a AS (
  SELECT conn_id, updated_at,
         CASE WHEN strpos(uri, '//') > 0 THEN regexp_replace(regexp_extract(uri, '//([^/]*)', 1), '^.*@', '') END AS hp
  FROM connections WHERE uri IS NOT NULL
)
SELECT conn_id, updated_at, split_part(hp, ':', 1) AS host,
       CASE WHEN strpos(hp, ':') > 0 AND regexp_full_match(substr(hp, strpos(hp, ':') + 1), '[0-9]+')
            THEN TRY_CAST(substr(hp, strpos(hp, ':') + 1) AS INTEGER) END AS port
FROM a
