-- Views without rerun duplicates: the smallest id per (source_id, data_table); null tables stay.
SELECT * FROM registry_views v
WHERE v.data_table IS NULL
   OR v.id = (SELECT min(id) FROM registry_views u
              WHERE u.source_id IS NOT DISTINCT FROM v.source_id AND u.data_table = v.data_table)
