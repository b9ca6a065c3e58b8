-- Geography code of every snapshot state (smallest code) and how many distinct codes match.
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
states AS (SELECT state FROM isn UNION SELECT state FROM msn)
SELECT s.state, min(f.state_code) AS state_code, CAST(count(DISTINCT f.state_code) AS BIGINT) AS n_codes
FROM states s LEFT JOIN fips_codes f ON f.state = s.state
GROUP BY s.state
