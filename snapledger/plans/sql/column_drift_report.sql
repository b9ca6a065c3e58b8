-- Columns whose declared type, nullability or position changes between consecutive snapshots.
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
), cols AS (
    SELECT *, rank() OVER (PARTITION BY table_schema, table_name ORDER BY column_number) AS position
    FROM lake_columns
), fam AS (
    SELECT *, CASE WHEN column_type IN ('smallint', 'integer', 'bigint', 'smallserial', 'serial', 'bigserial') THEN 'integer'
                   WHEN column_type IN ('real', 'double precision') OR starts_with(column_type, 'numeric') THEN 'number'
                   WHEN column_type = 'text' OR starts_with(column_type, 'character') OR column_type = '"char"' THEN 'string'
                   ELSE column_type END AS family
    FROM cols
), joined AS (
    SELECT p.state, p.year, p.token, p.prev_token, c.column_name,
           o.column_type AS prev_type, c.column_type AS cur_type,
           o.column_type <> c.column_type AS type_changed,
           o.column_not_null <> c.column_not_null AS not_null_changed,
           o.position <> c.position AS position_changed,
           o.family = c.family AS compatible
    FROM pairs p
    JOIN fam c ON c.table_schema = p.state AND c.table_name = p.table_name
    JOIN fam o ON o.table_schema = p.state AND o.column_name = c.column_name
         AND o.table_name = 'tmc_identification_' || lpad(CAST(p.year AS VARCHAR), 4, '0') || '_v' || p.prev_token
    WHERE p.prev_token IS NOT NULL
)
SELECT * FROM joined WHERE type_changed OR not_null_changed OR position_changed
