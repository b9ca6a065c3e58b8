-- Descriptors that registration ignores, and why.
SELECT d.descriptor_no, d.name,
       CASE WHEN EXISTS (SELECT 1 FROM registry_sources s WHERE s.name = d.name) THEN 'already_registered'
            ELSE 'repeated_name' END AS reason
FROM source_descriptors d
WHERE EXISTS (SELECT 1 FROM registry_sources s WHERE s.name = d.name)
   OR EXISTS (SELECT 1 FROM source_descriptors e WHERE e.name = d.name AND e.descriptor_no < d.descriptor_no)
