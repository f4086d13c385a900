-- URI composed from stored parts: conn_type://[login[:password]@]host[:port][/schema]; NULL without a host.
WITH c AS (
  SELECT conn_id, updated_at, conn_type, nullif(host, '') AS h, port, nullif(login, '') AS l,
         nullif(password, '') AS p, nullif(schema_name, '') AS s
  FROM connections WHERE uri IS NULL
)
SELECT conn_id, updated_at,
       CASE WHEN h IS NOT NULL THEN
         conn_type || '://'
         || CASE WHEN l IS NOT NULL THEN url_encode(l) || CASE WHEN p IS NOT NULL THEN ':' || url_encode(p) ELSE '' END || '@' ELSE '' END
         || h
         || CASE WHEN port IS NOT NULL THEN ':' || CAST(port AS VARCHAR) ELSE '' END
         || CASE WHEN s IS NOT NULL THEN '/' || s ELSE '' END
       END AS uri
FROM c
