-- Year-based version (dense rank of year within the state, from 0) and the
-- position of the token within its chain.
WITH snaps AS (
    SELECT DISTINCT table_schema AS state,
           CAST(substr(table_name, 20, 4) AS SMALLINT) AS year,
           substr(table_name, 26, 15) AS token
    FROM lake_files
    WHERE regexp_full_match(table_schema, '[a-z]{2}')
      AND regexp_matches(table_name, '^tmc_identification_[0-9]{4}_v')
)
SELECT state, year, token,
       CAST(dense_rank() OVER (PARTITION BY state ORDER BY year) - 1 AS VARCHAR) AS version,
       CAST(row_number() OVER (PARTITION BY state, year ORDER BY token) - 1 AS INTEGER) AS snapshot_index
FROM snaps
