-- Snapshot-like tables that discovery skips ('schema', 'name') or merges ('collapsed').
WITH tables AS (SELECT DISTINCT table_schema, table_name FROM lake_files),
profiles AS (
    SELECT * FROM (VALUES ('tmc_identification', 20, 26, 15), ('tmc_metadata', 14, 20, 14))
        AS t(prefix, year_at, token_at, token_len)
), classified AS (
    SELECT t.table_schema, t.table_name,
           CASE WHEN NOT regexp_full_match(t.table_schema, '[a-z]{2}') THEN 'schema'
                WHEN NOT regexp_matches(t.table_name, '^' || p.prefix || '_[0-9]{4}_v') THEN 'name'
                WHEN t.table_name <> p.prefix || '_'
                     || lpad(CAST(CAST(substr(t.table_name, p.year_at, 4) AS SMALLINT) AS VARCHAR), 4, '0')
                     || '_v' || substr(t.table_name, p.token_at, p.token_len) THEN 'collapsed'
           END AS reason
    FROM tables t JOIN profiles p ON starts_with(t.table_name, p.prefix || '_')
)
SELECT table_schema, table_name, reason FROM classified WHERE reason IS NOT NULL
