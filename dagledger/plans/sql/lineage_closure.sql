-- Every (ancestor, descendant) pair joined by a directed path, with the fewest edges (depth bounded by the node count).
WITH RECURSIVE
e AS (SELECT DISTINCT src_id, dst_id FROM lineage_edges),
n AS (SELECT count(*) AS k FROM (SELECT src_id FROM e UNION SELECT dst_id FROM e)),
r(ancestor, descendant, distance) AS (
  SELECT src_id, dst_id, 1 FROM e
  UNION
  SELECT r.ancestor, e.dst_id, r.distance + 1 FROM r JOIN e ON e.src_id = r.descendant, n WHERE r.distance < n.k
)
SELECT ancestor, descendant, CAST(min(distance) AS INTEGER) AS distance FROM r GROUP BY 1, 2
