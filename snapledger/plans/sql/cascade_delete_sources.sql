-- Views that remain after deleting DAILY sources and their views.
SELECT * FROM registry_views
WHERE source_id IS NULL
   OR source_id NOT IN (SELECT id FROM registry_sources WHERE update_interval = 'DAILY' AND id IS NOT NULL)
