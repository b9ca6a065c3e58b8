-- Each identification snapshot with the previous token of its (state, year) chain.
WITH snaps AS (
    SELECT DISTINCT table_schema AS state,
           CAST(substr(table_name, 20, 4) AS SMALLINT) AS year,
           substr(table_name, 26, 15) AS token
    FROM lake_files
    WHERE regexp_full_match(table_schema, '[a-z]{2}')
      AND regexp_matches(table_name, '^tmc_identification_[0-9]{4}_v')
)
SELECT state, year, token,
       lag(token) OVER (PARTITION BY state, year ORDER BY token) AS prev_token
FROM snaps
