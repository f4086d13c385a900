-- Connected components ignoring direction: every node labelled with the least node id it reaches.
WITH RECURSIVE
e AS (SELECT src_id AS a, dst_id AS b FROM lineage_edges UNION SELECT dst_id, src_id FROM lineage_edges),
nodes AS (SELECT a AS n FROM e UNION SELECT b FROM e),
r(n, c) AS (SELECT n, n FROM nodes UNION SELECT e.b, r.c FROM r JOIN e ON e.a = r.n),
lab AS (SELECT n, min(c) AS c FROM r GROUP BY n)
SELECT n AS node_id, c AS component_id, count(*) OVER (PARTITION BY c) AS component_size FROM lab
