-- Violations of the registry's keys, not-null and unique names and view-to-source references.
SELECT 'registry_sources' AS relation, 'primary_key' AS check_name, 'id' AS column_name, id AS row_id, CAST(id AS VARCHAR) AS value
FROM registry_sources WHERE id IS NULL OR id IN (SELECT id FROM registry_sources GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'registry_sources', 'not_null', 'name', id, NULL FROM registry_sources WHERE name IS NULL
UNION ALL
SELECT 'registry_sources', 'unique', 'name', id, name FROM registry_sources
WHERE name IN (SELECT name FROM registry_sources WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1)
UNION ALL
SELECT 'registry_views', 'primary_key', 'id', id, CAST(id AS VARCHAR)
FROM registry_views WHERE id IS NULL OR id IN (SELECT id FROM registry_views GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'registry_views', 'not_null', 'source_id', id, NULL FROM registry_views WHERE source_id IS NULL
UNION ALL
SELECT 'registry_views', 'foreign_key', 'source_id', id, CAST(source_id AS VARCHAR) FROM registry_views v
WHERE source_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM registry_sources s WHERE s.id = v.source_id)
