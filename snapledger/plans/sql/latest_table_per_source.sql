-- Each source's byte-greatest data_table, split at the dot after removing quotes.
WITH latest AS (SELECT source_id, max(data_table) AS data_table FROM registry_views GROUP BY source_id)
SELECT source_id, data_table,
       CASE WHEN data_table IS NOT NULL THEN string_split(replace(data_table, '"', ''), '.')[1] END AS table_schema,
       CASE WHEN data_table IS NOT NULL THEN string_split(replace(data_table, '"', ''), '.')[2] END AS table_name
FROM latest
