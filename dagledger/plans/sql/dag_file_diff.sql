-- Every path of the local copy and the remote source, labelled.
WITH o AS (SELECT * FROM dag_files WHERE side = 'local'), n AS (SELECT * FROM dag_files WHERE side = 'remote')
SELECT coalesce(n.path, o.path) AS path,
       CASE WHEN o.path IS NULL THEN 'insert' WHEN n.path IS NULL THEN 'delete'
            WHEN o.etag IS NOT DISTINCT FROM n.etag AND o.size IS NOT DISTINCT FROM n.size
                 AND o.mtime IS NOT DISTINCT FROM n.mtime THEN 'same' ELSE 'update' END AS change,
       o.etag AS old_etag, n.etag AS new_etag
FROM o FULL OUTER JOIN n ON o.path = n.path
