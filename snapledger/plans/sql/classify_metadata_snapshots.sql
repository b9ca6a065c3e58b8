-- Label of every metadata snapshot against its predecessor, the box as text.
-- Bag differences are taken with EXCEPT ALL per pair, over rows projected on
-- the listed columns.
WITH candidates AS (
    SELECT DISTINCT table_schema, table_name
    FROM lake_files
    WHERE regexp_full_match(table_schema, '[a-z]{2}')
      AND regexp_matches(table_name, '^tmc_metadata_[0-9]{4}_v')
), keyed AS (
    SELECT table_schema AS state,
           CAST(substr(table_name, 14, 4) AS SMALLINT) AS year,
           substr(table_name, 20, 14) AS token,
           table_name AS listed_name
    FROM candidates
), snaps AS (
    SELECT state, year, token,
           'tmc_metadata_' || lpad(CAST(year AS VARCHAR), 4, '0') || '_v' || token AS table_name,
           bool_or(listed_name = 'tmc_metadata_' || lpad(CAST(year AS VARCHAR), 4, '0') || '_v' || token) AS table_exists
    FROM keyed
    GROUP BY state, year, token
), pairs AS (
    SELECT *, lag(token) OVER (PARTITION BY state, year ORDER BY token) AS prev_token
    FROM snaps
), names AS (
    SELECT table_schema, table_name, list_sort(list(column_name)) AS names
    FROM lake_columns
    GROUP BY table_schema, table_name
), labelled AS (
    SELECT p.*, coalesce(nc.names, []) AS cur_names, coalesce(np.names, []) AS prev_names
    FROM pairs p
    LEFT JOIN names nc ON nc.table_schema = p.state AND nc.table_name = p.table_name
    LEFT JOIN names np ON np.table_schema = p.state
         AND np.table_name = 'tmc_metadata_' || lpad(CAST(p.year AS VARCHAR), 4, '0') || '_v' || p.prev_token
), flags AS (
    SELECT table_schema, table_name,
           bool_or(column_name = 'tmc') AS f_tmc,
           bool_or(column_name = 'tmctype') AS f_tmctype,
           bool_or(column_name = 'roadnumber') AS f_roadnumber,
           bool_or(column_name = 'roadname') AS f_roadname,
           bool_or(column_name = 'firstname') AS f_firstname,
           bool_or(column_name = 'direction') AS f_direction,
           bool_or(column_name = 'county') AS f_county,
           bool_or(column_name = 'state_code') AS f_state_code,
           bool_or(column_name = 'f_system') AS f_f_system,
           bool_or(column_name = 'faciltype') AS f_faciltype,
           bool_or(column_name = 'structype') AS f_structype,
           bool_or(column_name = 'thrulanes') AS f_thrulanes,
           bool_or(column_name = 'route_sign') AS f_route_sign,
           bool_or(column_name = 'aadt') AS f_aadt,
           bool_or(column_name = 'aadt_singl') AS f_aadt_singl,
           bool_or(column_name = 'aadt_combi') AS f_aadt_combi,
           bool_or(column_name = 'is_nhs') AS f_is_nhs,
           bool_or(column_name = 'miles') AS f_miles,
           bool_or(column_name = 'urban_code') AS f_urban_code,
           bool_or(column_name = 'bounding_box') AS f_bounding_box
    FROM lake_columns
    GROUP BY table_schema, table_name
), proj AS (
    SELECT s.state, s.year, s.token,
           CASE WHEN coalesce(f.f_tmc, false) THEN r.tmc END AS tmc,
           CASE WHEN coalesce(f.f_tmctype, false) THEN r.tmctype END AS tmctype,
           CASE WHEN coalesce(f.f_roadnumber, false) THEN r.roadnumber END AS roadnumber,
           CASE WHEN coalesce(f.f_roadname, false) THEN r.roadname END AS roadname,
           CASE WHEN coalesce(f.f_firstname, false) THEN r.firstname END AS firstname,
           CASE WHEN coalesce(f.f_direction, false) THEN r.direction END AS direction,
           CASE WHEN coalesce(f.f_county, false) THEN r.county END AS county,
           CASE WHEN coalesce(f.f_state_code, false) THEN r.state_code END AS state_code,
           CASE WHEN coalesce(f.f_f_system, false) THEN r.f_system END AS f_system,
           CASE WHEN coalesce(f.f_faciltype, false) THEN r.faciltype END AS faciltype,
           CASE WHEN coalesce(f.f_structype, false) THEN r.structype END AS structype,
           CASE WHEN coalesce(f.f_thrulanes, false) THEN r.thrulanes END AS thrulanes,
           CASE WHEN coalesce(f.f_route_sign, false) THEN r.route_sign END AS route_sign,
           CASE WHEN coalesce(f.f_aadt, false) THEN r.aadt END AS aadt,
           CASE WHEN coalesce(f.f_aadt_singl, false) THEN r.aadt_singl END AS aadt_singl,
           CASE WHEN coalesce(f.f_aadt_combi, false) THEN r.aadt_combi END AS aadt_combi,
           CASE WHEN coalesce(f.f_is_nhs, false) THEN r.is_nhs END AS is_nhs,
           CASE WHEN coalesce(f.f_miles, false) THEN r.miles END AS miles,
           CASE WHEN coalesce(f.f_urban_code, false) THEN r.urban_code END AS urban_code,
           CASE WHEN coalesce(f.f_bounding_box, false) THEN CAST(r.bounding_box AS VARCHAR) END AS bounding_box
    FROM tmc_metadata_rows r
    JOIN snaps s ON r.table_schema = s.state AND r.table_name = s.table_name AND s.table_exists
    LEFT JOIN flags f ON f.table_schema = s.state AND f.table_name = s.table_name
), cmp AS (
    SELECT state, year, token, prev_token FROM labelled
    WHERE prev_token IS NOT NULL AND cur_names = prev_names
), prev_side AS (
    SELECT c.state AS pair_state, c.year AS pair_year, c.token AS pair_token, p.* EXCLUDE (state, year, token)
    FROM cmp c JOIN proj p ON p.state = c.state AND p.year = c.year AND p.token = c.prev_token
), cur_side AS (
    SELECT c.state AS pair_state, c.year AS pair_year, c.token AS pair_token, p.* EXCLUDE (state, year, token)
    FROM cmp c JOIN proj p ON p.state = c.state AND p.year = c.year AND p.token = c.token
), removed AS (
    SELECT pair_state, pair_year, pair_token, count(*) AS n
    FROM (SELECT * FROM prev_side EXCEPT ALL SELECT * FROM cur_side)
    GROUP BY ALL
), added AS (
    SELECT pair_state, pair_year, pair_token, count(*) AS n
    FROM (SELECT * FROM cur_side EXCEPT ALL SELECT * FROM prev_side)
    GROUP BY ALL
)
SELECT l.state, l.year, l.token, l.prev_token,
       CASE WHEN l.prev_token IS NULL THEN 'INITIAL_VERSION'
            WHEN l.cur_names <> l.prev_names THEN 'SCHEMA_CHANGED'
            WHEN coalesce(r.n, 0) > 0 THEN 'DATA_CHANGED'
            ELSE 'UNCHANGED' END AS previous_version_comparison,
       CAST(CASE WHEN l.prev_token IS NULL OR l.cur_names <> l.prev_names THEN 0 ELSE coalesce(r.n, 0) END AS BIGINT) AS n_removed,
       CAST(CASE WHEN l.prev_token IS NULL OR l.cur_names <> l.prev_names THEN 0 ELSE coalesce(a.n, 0) END AS BIGINT) AS n_added
FROM labelled l
LEFT JOIN removed r ON r.pair_state = l.state AND r.pair_year = l.year AND r.pair_token = l.token
LEFT JOIN added a ON a.pair_state = l.state AND a.pair_year = l.year AND a.pair_token = l.token
