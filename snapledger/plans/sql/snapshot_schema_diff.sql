-- Column names added and removed against the predecessor, exact and case-sensitive.
WITH snaps_keyed AS (
    SELECT DISTINCT table_schema AS state,
           CAST(substr(table_name, 20, 4) AS SMALLINT) AS year,
           substr(table_name, 26, 15) AS token,
           table_name AS listed_name
    FROM lake_files
    WHERE regexp_full_match(table_schema, '[a-z]{2}')
      AND regexp_matches(table_name, '^tmc_identification_[0-9]{4}_v')
), snaps AS (
    SELECT state, year, token,
           'tmc_identification_' || lpad(CAST(year AS VARCHAR), 4, '0') || '_v' || token AS table_name,
           bool_or(listed_name = 'tmc_identification_' || lpad(CAST(year AS VARCHAR), 4, '0') || '_v' || token) AS table_exists
    FROM snaps_keyed
    GROUP BY state, year, token
), pairs AS (
    SELECT *, lag(token) OVER (PARTITION BY state, year ORDER BY token) AS prev_token FROM snaps
), names AS (
    SELECT table_schema, table_name, list(column_name) AS names
    FROM lake_columns GROUP BY table_schema, table_name
), both_sides AS (
    SELECT p.state, p.year, p.token, p.prev_token,
           coalesce(nc.names, []) AS cur, coalesce(np.names, []) AS prev
    FROM pairs p
    LEFT JOIN names nc ON nc.table_schema = p.state AND nc.table_name = p.table_name
    LEFT JOIN names np ON np.table_schema = p.state
         AND np.table_name = 'tmc_identification_' || lpad(CAST(p.year AS VARCHAR), 4, '0') || '_v' || p.prev_token
    WHERE p.prev_token IS NOT NULL
)
SELECT state, year, token, prev_token,
       len(list_filter(cur, lambda x: NOT list_contains(prev, x))) > 0
         OR len(list_filter(prev, lambda x: NOT list_contains(cur, x))) > 0 AS schema_changed,
       list_sort(list_filter(cur, lambda x: NOT list_contains(prev, x))) AS added,
       list_sort(list_filter(prev, lambda x: NOT list_contains(cur, x))) AS removed
FROM both_sides
