-- Metadata data changes that vanish when the bounding box is left out of the comparison.
WITH snaps_keyed AS (
    SELECT DISTINCT table_schema AS state,
           CAST(substr(table_name, 14, 4) AS SMALLINT) AS year,
           substr(table_name, 20, 14) AS token,
           table_name AS listed_name
    FROM lake_files
    WHERE regexp_full_match(table_schema, '[a-z]{2}')
      AND regexp_matches(table_name, '^tmc_metadata_[0-9]{4}_v')
), snaps AS (
    SELECT state, year, token,
           'tmc_metadata_' || lpad(CAST(year AS VARCHAR), 4, '0') || '_v' || token AS table_name,
           bool_or(listed_name = 'tmc_metadata_' || lpad(CAST(year AS VARCHAR), 4, '0') || '_v' || token) AS table_exists
    FROM snaps_keyed
    GROUP BY state, year, token
), scanned_flags AS (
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
), scanned AS (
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
           CASE WHEN coalesce(f.f_bounding_box, false) THEN r.bounding_box END AS bounding_box
    FROM tmc_metadata_rows r
    JOIN snaps s ON r.table_schema = s.state AND r.table_name = s.table_name AND s.table_exists
    LEFT JOIN scanned_flags f ON f.table_schema = s.state AND f.table_name = s.table_name
), pairs AS (
    SELECT *, lag(token) OVER (PARTITION BY state, year ORDER BY token) AS prev_token FROM snaps
), names AS (
    SELECT table_schema, table_name, list_sort(list(column_name)) AS names FROM lake_columns GROUP BY ALL
), cmp AS (
    SELECT p.state, p.year, p.token, p.prev_token
    FROM pairs p
    LEFT JOIN names nc ON nc.table_schema = p.state AND nc.table_name = p.table_name
    LEFT JOIN names np ON np.table_schema = p.state
         AND np.table_name = 'tmc_metadata_' || lpad(CAST(p.year AS VARCHAR), 4, '0') || '_v' || p.prev_token
    WHERE p.prev_token IS NOT NULL AND coalesce(nc.names, []) = coalesce(np.names, [])
),
prev_full AS (
    SELECT c.state AS pair_state, c.year AS pair_year, c.token AS pair_token, s.tmc, s.tmctype, s.roadnumber, s.roadname, s.firstname, s.direction, s.county, s.state_code, s.f_system, s.faciltype, s.structype, s.thrulanes, s.route_sign, s.aadt, s.aadt_singl, s.aadt_combi, s.is_nhs, s.miles, s.urban_code, s.bounding_box
    FROM cmp c JOIN scanned s ON s.state = c.state AND s.year = c.year AND s.token = c.prev_token
), cur_full AS (
    SELECT c.state AS pair_state, c.year AS pair_year, c.token AS pair_token, s.tmc, s.tmctype, s.roadnumber, s.roadname, s.firstname, s.direction, s.county, s.state_code, s.f_system, s.faciltype, s.structype, s.thrulanes, s.route_sign, s.aadt, s.aadt_singl, s.aadt_combi, s.is_nhs, s.miles, s.urban_code, s.bounding_box
    FROM cmp c JOIN scanned s ON s.state = c.state AND s.year = c.year AND s.token = c.token
), removed_full AS (
    SELECT pair_state, pair_year, pair_token, count(*) AS n
    FROM (SELECT * FROM prev_full EXCEPT ALL SELECT * FROM cur_full) GROUP BY ALL
),
prev_nobox AS (
    SELECT c.state AS pair_state, c.year AS pair_year, c.token AS pair_token, s.tmc, s.tmctype, s.roadnumber, s.roadname, s.firstname, s.direction, s.county, s.state_code, s.f_system, s.faciltype, s.structype, s.thrulanes, s.route_sign, s.aadt, s.aadt_singl, s.aadt_combi, s.is_nhs, s.miles, s.urban_code
    FROM cmp c JOIN scanned s ON s.state = c.state AND s.year = c.year AND s.token = c.prev_token
), cur_nobox AS (
    SELECT c.state AS pair_state, c.year AS pair_year, c.token AS pair_token, s.tmc, s.tmctype, s.roadnumber, s.roadname, s.firstname, s.direction, s.county, s.state_code, s.f_system, s.faciltype, s.structype, s.thrulanes, s.route_sign, s.aadt, s.aadt_singl, s.aadt_combi, s.is_nhs, s.miles, s.urban_code
    FROM cmp c JOIN scanned s ON s.state = c.state AND s.year = c.year AND s.token = c.token
), removed_nobox AS (
    SELECT pair_state, pair_year, pair_token, count(*) AS n
    FROM (SELECT * FROM prev_nobox EXCEPT ALL SELECT * FROM cur_nobox) GROUP BY ALL
)
SELECT c.state, c.year, c.token, c.prev_token, CAST(f.n AS BIGINT) AS n_box_removed
FROM cmp c
JOIN removed_full f ON f.pair_state = c.state AND f.pair_year = c.year AND f.pair_token = c.token
LEFT JOIN removed_nobox b ON b.pair_state = c.state AND b.pair_year = c.year AND b.pair_token = c.token
WHERE f.n > 0 AND coalesce(b.n, 0) = 0
