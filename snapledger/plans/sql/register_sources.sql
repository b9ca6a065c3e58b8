-- registry_sources plus each descriptor whose name is new and not repeated earlier.
WITH fresh AS (
    SELECT d.* FROM source_descriptors d
    WHERE NOT EXISTS (SELECT 1 FROM registry_sources s WHERE s.name = d.name)
      AND NOT EXISTS (SELECT 1 FROM source_descriptors e WHERE e.name = d.name AND e.descriptor_no < d.descriptor_no)
)
SELECT * FROM registry_sources
UNION ALL
SELECT CAST((SELECT coalesce(max(id), 0) FROM registry_sources)
            + row_number() OVER (ORDER BY descriptor_no) AS BIGINT),
       name, update_interval, category, description, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)
FROM fresh
