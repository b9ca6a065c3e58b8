-- Unregistered snapshots and registered tables missing from the lake, per profile source.
WITH isn_keyed AS (
    SELECT DISTINCT table_schema AS state,
           CAST(substr(table_name, 20, 4) AS SMALLINT) AS year,
           substr(table_name, 26, 15) AS token,
           table_name AS listed_name
    FROM lake_files
    WHERE regexp_full_match(table_schema, '[a-z]{2}')
      AND regexp_matches(table_name, '^tmc_identification_[0-9]{4}_v')
), isn AS (
    SELECT state, year, token,
           'tmc_identification_' || lpad(CAST(year AS VARCHAR), 4, '0') || '_v' || token AS table_name,
           bool_or(listed_name = 'tmc_identification_' || lpad(CAST(year AS VARCHAR), 4, '0') || '_v' || token) AS table_exists
    FROM isn_keyed
    GROUP BY state, year, token
), msn_keyed AS (
    SELECT DISTINCT table_schema AS state,
           CAST(substr(table_name, 14, 4) AS SMALLINT) AS year,
           substr(table_name, 20, 14) AS token,
           table_name AS listed_name
    FROM lake_files
    WHERE regexp_full_match(table_schema, '[a-z]{2}')
      AND regexp_matches(table_name, '^tmc_metadata_[0-9]{4}_v')
), msn AS (
    SELECT state, year, token,
           'tmc_metadata_' || lpad(CAST(year AS VARCHAR), 4, '0') || '_v' || token AS table_name,
           bool_or(listed_name = 'tmc_metadata_' || lpad(CAST(year AS VARCHAR), 4, '0') || '_v' || token) AS table_exists
    FROM msn_keyed
    GROUP BY state, year, token
),
lake AS (
    SELECT 'PROBE:TMC_IDENTIFICATION' AS source_name, '"' || state || '".' || table_name AS data_table FROM isn WHERE table_exists
    UNION
    SELECT 'PROBE:TMC_METADATA', '"' || state || '".' || table_name FROM msn WHERE table_exists
), registered AS (
    SELECT DISTINCT s.name AS source_name, v.data_table
    FROM registry_views v JOIN registry_sources s ON s.id = v.source_id
    WHERE s.name IN ('PROBE:TMC_IDENTIFICATION', 'PROBE:TMC_METADATA') AND v.data_table IS NOT NULL
)
SELECT source_name, data_table, 'unregistered' AS status FROM (SELECT * FROM lake EXCEPT SELECT * FROM registered)
UNION ALL
SELECT source_name, data_table, 'missing_table' AS status FROM (SELECT * FROM registered EXCEPT SELECT * FROM lake)
