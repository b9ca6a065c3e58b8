-- Per chain: versions that changed schema, added or removed columns, or widened a declared type.
WITH snaps AS (
    SELECT DISTINCT table_schema AS state, CAST(substr(table_name, 20, 4) AS SMALLINT) AS year,
           substr(table_name, 26, 15) AS token
    FROM lake_files
    WHERE regexp_full_match(table_schema, '[a-z]{2}')
      AND regexp_matches(table_name, '^tmc_identification_[0-9]{4}_v')
), pairs AS (
    SELECT *, lag(token) OVER (PARTITION BY state, year ORDER BY token) AS prev_token FROM snaps
), cols AS (
    SELECT DISTINCT table_schema AS state, table_name, column_name, column_type AS t,
           TRY_CAST(regexp_extract(column_type, '^character( varying)?\(([0-9]+)\)$', 2) AS INT) AS len,
           TRY_CAST(regexp_extract(column_type, '^numeric\(([0-9]+),([0-9]+)\)$', 1) AS INT) AS p,
           TRY_CAST(regexp_extract(column_type, '^numeric\(([0-9]+),([0-9]+)\)$', 2) AS INT) AS s
    FROM lake_columns
), flags AS (
    SELECT v.state, v.year, v.token, v.prev_token,
        EXISTS (SELECT 1 FROM cols c WHERE c.state = v.state AND c.table_name = format('tmc_identification_{:04d}_v{}', v.year, v.token)
                AND NOT EXISTS (SELECT 1 FROM cols b WHERE b.state = v.state AND b.table_name = format('tmc_identification_{:04d}_v{}', v.year, v.prev_token) AND b.column_name = c.column_name)) AS added,
        EXISTS (SELECT 1 FROM cols b WHERE b.state = v.state AND b.table_name = format('tmc_identification_{:04d}_v{}', v.year, v.prev_token)
                AND NOT EXISTS (SELECT 1 FROM cols c WHERE c.state = v.state AND c.table_name = format('tmc_identification_{:04d}_v{}', v.year, v.token) AND b.column_name = c.column_name)) AS removed,
        EXISTS (SELECT 1 FROM cols b JOIN cols c ON b.column_name = c.column_name AND b.state = c.state
                WHERE b.state = v.state AND b.table_name = format('tmc_identification_{:04d}_v{}', v.year, v.prev_token)
                  AND c.table_name = format('tmc_identification_{:04d}_v{}', v.year, v.token)
                  AND ((b.t = 'smallint' AND c.t IN ('integer', 'bigint')) OR (b.t = 'integer' AND c.t = 'bigint')
                       OR (b.t = 'real' AND c.t = 'double precision')
                       OR (b.len IS NOT NULL AND (c.t IN ('character varying', 'text') OR c.len > b.len))
                       OR (b.p IS NOT NULL AND (c.t = 'numeric' OR (c.s >= b.s AND c.p - c.s >= b.p - b.s AND c.p > b.p))))) AS widened
    FROM pairs v WHERE v.prev_token IS NOT NULL
)
SELECT s.state, s.year, count(f.token) AS n_versions,
       count(f.token) FILTER (WHERE added OR removed) AS n_schema_changed, count(f.token) FILTER (WHERE added) AS n_added,
       count(f.token) FILTER (WHERE removed) AS n_removed, count(f.token) FILTER (WHERE widened) AS n_widened
FROM snaps s LEFT JOIN flags f ON f.state = s.state AND f.year = s.year AND f.token = s.token
GROUP BY s.state, s.year
