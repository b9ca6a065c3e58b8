-- Identification snapshots of the listing: candidates by schema and name
-- pattern, year and token cut out of the name, equal keys collapsed.
WITH candidates AS (
    SELECT DISTINCT table_schema, table_name
    FROM lake_files
    WHERE regexp_full_match(table_schema, '[a-z]{2}')
      AND regexp_matches(table_name, '^tmc_identification_[0-9]{4}_v')
), keyed AS (
    SELECT table_schema AS state,
           CAST(substr(table_name, 20, 4) AS SMALLINT) AS year,
           substr(table_name, 26, 15) AS token,
           table_name AS listed_name
    FROM candidates
)
SELECT state, year, token,
       'tmc_identification_' || lpad(CAST(year AS VARCHAR), 4, '0') || '_v' || token AS table_name,
       bool_or(listed_name = 'tmc_identification_' || lpad(CAST(year AS VARCHAR), 4, '0') || '_v' || token) AS table_exists
FROM keyed
GROUP BY state, year, token
