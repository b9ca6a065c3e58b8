-- Per source: views, distinct tables, date coverage and latest update.
SELECT s.id AS source_id, s.name,
       CAST(count(v.id) AS BIGINT) AS n_views,
       CAST(count(DISTINCT v.data_table) AS BIGINT) AS n_tables,
       min(v.start_date) AS first_start_date, max(v.end_date) AS last_end_date,
       max(v.last_updated) AS last_updated
FROM registry_sources s LEFT JOIN registry_views v ON v.source_id = s.id
GROUP BY s.id, s.name
