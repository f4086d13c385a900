-- Requirement manifests and whether they name a constraints file (plain text test).
SELECT manifest_id, env_name, contains(text, '-c ') OR contains(text, '--constraint ') AS has_constraint
FROM manifests WHERE kind = 'requirements'
