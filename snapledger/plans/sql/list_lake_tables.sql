-- Tables of the listing with file count, bytes and landing times.
SELECT table_schema, table_name,
       CAST(count(*) AS BIGINT) AS n_files,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
       min(modified_at) AS first_modified,
       max(modified_at) AS last_modified,
       'warehouse/' || table_schema || '/' || table_name || '/' AS table_path
FROM lake_files
GROUP BY table_schema, table_name
