-- Final registry_views after registering sources, then identification, then metadata snapshots.
WITH fresh_sources AS (
    SELECT d.* FROM source_descriptors d
    WHERE NOT EXISTS (SELECT 1 FROM registry_sources s WHERE s.name = d.name)
      AND NOT EXISTS (SELECT 1 FROM source_descriptors e WHERE e.name = d.name AND e.descriptor_no < d.descriptor_no)
), all_sources AS (
    SELECT id, name FROM registry_sources
    UNION ALL
    SELECT CAST((SELECT coalesce(max(id), 0) FROM registry_sources)
                + row_number() OVER (ORDER BY descriptor_no) AS BIGINT), name
    FROM fresh_sources
), registry_sources AS (SELECT * FROM all_sources),
labels_i AS (
WITH candidates_i AS (
    SELECT DISTINCT table_schema, table_name
    FROM lake_files
    WHERE regexp_full_match(table_schema, '[a-z]{2}')
      AND regexp_matches(table_name, '^tmc_identification_[0-9]{4}_v')
), keyed_i AS (
    SELECT table_schema AS state,
           CAST(substr(table_name, 20, 4) AS SMALLINT) AS year,
           substr(table_name, 26, 15) AS token,
           table_name AS listed_name
    FROM candidates_i
), snaps_i AS (
    SELECT state, year, token,
           'tmc_identification_' || lpad(CAST(year AS VARCHAR), 4, '0') || '_v' || token AS table_name,
           bool_or(listed_name = 'tmc_identification_' || lpad(CAST(year AS VARCHAR), 4, '0') || '_v' || token) AS table_exists
    FROM keyed_i
    GROUP BY state, year, token
), pairs_i AS (
    SELECT *, lag(token) OVER (PARTITION BY state, year ORDER BY token) AS prev_token
    FROM snaps_i
), names_i AS (
    SELECT table_schema, table_name, list_sort(list(column_name)) AS names_i
    FROM lake_columns
    GROUP BY table_schema, table_name
), labelled_i AS (
    SELECT p.*, coalesce(nc.names_i, []) AS cur_names, coalesce(np.names_i, []) AS prev_names
    FROM pairs_i p
    LEFT JOIN names_i nc ON nc.table_schema = p.state AND nc.table_name = p.table_name
    LEFT JOIN names_i np ON np.table_schema = p.state
         AND np.table_name = 'tmc_identification_' || lpad(CAST(p.year AS VARCHAR), 4, '0') || '_v' || p.prev_token
), flags_i AS (
    SELECT table_schema, table_name,
           bool_or(column_name = 'tmc') AS f_tmc,
           bool_or(column_name = 'road') AS f_road,
           bool_or(column_name = 'direction') AS f_direction,
           bool_or(column_name = 'intersection') AS f_intersection,
           bool_or(column_name = 'state') AS f_state,
           bool_or(column_name = 'county') AS f_county,
           bool_or(column_name = 'zip') AS f_zip,
           bool_or(column_name = 'start_latitude') AS f_start_latitude,
           bool_or(column_name = 'start_longitude') AS f_start_longitude,
           bool_or(column_name = 'end_latitude') AS f_end_latitude,
           bool_or(column_name = 'end_longitude') AS f_end_longitude,
           bool_or(column_name = 'miles') AS f_miles,
           bool_or(column_name = 'road_order') AS f_road_order,
           bool_or(column_name = 'f_system') AS f_f_system,
           bool_or(column_name = 'faciltype') AS f_faciltype,
           bool_or(column_name = 'thrulanes') AS f_thrulanes,
           bool_or(column_name = 'aadt') AS f_aadt,
           bool_or(column_name = 'nhs') AS f_nhs,
           bool_or(column_name = 'isprimary') AS f_isprimary,
           bool_or(column_name = 'route_numbers') AS f_route_numbers,
           bool_or(column_name = 'active_start_date') AS f_active_start_date,
           bool_or(column_name = 'active_end_date') AS f_active_end_date,
           bool_or(column_name = 'nhs_pct') AS f_nhs_pct
    FROM lake_columns
    GROUP BY table_schema, table_name
), proj_i AS (
    SELECT s.state, s.year, s.token,
           CASE WHEN coalesce(f.f_tmc, false) THEN r.tmc END AS tmc,
           CASE WHEN coalesce(f.f_road, false) THEN r.road END AS road,
           CASE WHEN coalesce(f.f_direction, false) THEN r.direction END AS direction,
           CASE WHEN coalesce(f.f_intersection, false) THEN r.intersection END AS intersection,
           CASE WHEN coalesce(f.f_state, false) THEN r.state END AS state,
           CASE WHEN coalesce(f.f_county, false) THEN r.county END AS county,
           CASE WHEN coalesce(f.f_zip, false) THEN r.zip END AS zip,
           CASE WHEN coalesce(f.f_start_latitude, false) THEN r.start_latitude END AS start_latitude,
           CASE WHEN coalesce(f.f_start_longitude, false) THEN r.start_longitude END AS start_longitude,
           CASE WHEN coalesce(f.f_end_latitude, false) THEN r.end_latitude END AS end_latitude,
           CASE WHEN coalesce(f.f_end_longitude, false) THEN r.end_longitude END AS end_longitude,
           CASE WHEN coalesce(f.f_miles, false) THEN r.miles END AS miles,
           CASE WHEN coalesce(f.f_road_order, false) THEN r.road_order END AS road_order,
           CASE WHEN coalesce(f.f_f_system, false) THEN r.f_system END AS f_system,
           CASE WHEN coalesce(f.f_faciltype, false) THEN r.faciltype END AS faciltype,
           CASE WHEN coalesce(f.f_thrulanes, false) THEN r.thrulanes END AS thrulanes,
           CASE WHEN coalesce(f.f_aadt, false) THEN r.aadt END AS aadt,
           CASE WHEN coalesce(f.f_nhs, false) THEN r.nhs END AS nhs,
           CASE WHEN coalesce(f.f_isprimary, false) THEN r.isprimary END AS isprimary,
           CASE WHEN coalesce(f.f_route_numbers, false) THEN r.route_numbers END AS route_numbers,
           CASE WHEN coalesce(f.f_active_start_date, false) THEN r.active_start_date END AS active_start_date,
           CASE WHEN coalesce(f.f_active_end_date, false) THEN r.active_end_date END AS active_end_date,
           CASE WHEN coalesce(f.f_nhs_pct, false) THEN r.nhs_pct END AS nhs_pct
    FROM tmc_identification_rows r
    JOIN snaps_i s ON r.table_schema = s.state AND r.table_name = s.table_name AND s.table_exists
    LEFT JOIN flags_i f ON f.table_schema = s.state AND f.table_name = s.table_name
), cmp_i AS (
    SELECT state, year, token, prev_token FROM labelled_i
    WHERE prev_token IS NOT NULL AND cur_names = prev_names
), prev_side_i AS (
    SELECT c.state AS pair_state, c.year AS pair_year, c.token AS pair_token, p.* EXCLUDE (state, year, token)
    FROM cmp_i c JOIN proj_i p ON p.state = c.state AND p.year = c.year AND p.token = c.prev_token
), cur_side_i AS (
    SELECT c.state AS pair_state, c.year AS pair_year, c.token AS pair_token, p.* EXCLUDE (state, year, token)
    FROM cmp_i c JOIN proj_i p ON p.state = c.state AND p.year = c.year AND p.token = c.token
), removed_i AS (
    SELECT pair_state, pair_year, pair_token, count(*) AS n
    FROM (SELECT * FROM prev_side_i EXCEPT ALL SELECT * FROM cur_side_i)
    GROUP BY ALL
), added_i AS (
    SELECT pair_state, pair_year, pair_token, count(*) AS n
    FROM (SELECT * FROM cur_side_i EXCEPT ALL SELECT * FROM prev_side_i)
    GROUP BY ALL
)
SELECT l.state, l.year, l.token, l.prev_token,
       CASE WHEN l.prev_token IS NULL THEN 'INITIAL_VERSION'
            WHEN l.cur_names <> l.prev_names THEN 'SCHEMA_CHANGED'
            WHEN coalesce(r.n, 0) > 0 THEN 'DATA_CHANGED'
            ELSE 'UNCHANGED' END AS previous_version_comparison,
       CAST(CASE WHEN l.prev_token IS NULL OR l.cur_names <> l.prev_names THEN 0 ELSE coalesce(r.n, 0) END AS BIGINT) AS n_removed,
       CAST(CASE WHEN l.prev_token IS NULL OR l.cur_names <> l.prev_names THEN 0 ELSE coalesce(a.n, 0) END AS BIGINT) AS n_added
FROM labelled_i l
LEFT JOIN removed_i r ON r.pair_state = l.state AND r.pair_year = l.year AND r.pair_token = l.token
LEFT JOIN added_i a ON a.pair_state = l.state AND a.pair_year = l.year AND a.pair_token = l.token
), snaps_keyed_i AS (
    SELECT DISTINCT table_schema AS state,
           CAST(substr(table_name, 20, 4) AS SMALLINT) AS year,
           substr(table_name, 26, 15) AS token,
           table_name AS listed_name
    FROM lake_files
    WHERE regexp_full_match(table_schema, '[a-z]{2}')
      AND regexp_matches(table_name, '^tmc_identification_[0-9]{4}_v')
), snaps_i AS (
    SELECT state, year, token,
           'tmc_identification_' || lpad(CAST(year AS VARCHAR), 4, '0') || '_v' || token AS table_name,
           bool_or(listed_name = 'tmc_identification_' || lpad(CAST(year AS VARCHAR), 4, '0') || '_v' || token) AS table_exists
    FROM snaps_keyed_i
    GROUP BY state, year, token
), numbered_i AS (
    SELECT s.*, CAST(dense_rank() OVER (PARTITION BY state ORDER BY year) - 1 AS VARCHAR) AS version
    FROM snaps_i s
), codes_i AS (SELECT state, min(state_code) AS state_code FROM fips_codes GROUP BY state),
new_rows_i AS (
    SELECT n.state, n.year, n.token,
           (SELECT min(id) FROM registry_sources WHERE name = 'PROBE:TMC_IDENTIFICATION') AS source_id,
           'TABULAR' AS data_type, 'YEAR' AS interval_version, c.state_code AS geography_version,
           n.version, 'https://downloads.example.org/probe/' AS source_url, 'PROBE_VENDOR' AS publisher,
           '"' || n.state || '".' || n.table_name AS data_table, 'https://downloads.example.org/probe/' AS download_url,
           CAST(NULL AS VARCHAR) AS tiles_url,
           make_date(n.year, 1, 1) AS start_date, make_date(n.year, 12, 31) AS end_date,
           strptime(upper(n.token), '%Y%m%dT%H%M%S') AS last_updated,
           json_object('previous_version_comparison', l.previous_version_comparison)::VARCHAR AS statistics
    FROM numbered_i n
    JOIN labels_i l USING (state, year, token)
    LEFT JOIN codes_i c ON c.state = n.state
), labels_m AS (
WITH candidates_m AS (
    SELECT DISTINCT table_schema, table_name
    FROM lake_files
    WHERE regexp_full_match(table_schema, '[a-z]{2}')
      AND regexp_matches(table_name, '^tmc_metadata_[0-9]{4}_v')
), keyed_m AS (
    SELECT table_schema AS state,
           CAST(substr(table_name, 14, 4) AS SMALLINT) AS year,
           substr(table_name, 20, 14) AS token,
           table_name AS listed_name
    FROM candidates_m
), snaps_m AS (
    SELECT state, year, token,
           'tmc_metadata_' || lpad(CAST(year AS VARCHAR), 4, '0') || '_v' || token AS table_name,
           bool_or(listed_name = 'tmc_metadata_' || lpad(CAST(year AS VARCHAR), 4, '0') || '_v' || token) AS table_exists
    FROM keyed_m
    GROUP BY state, year, token
), pairs_m AS (
    SELECT *, lag(token) OVER (PARTITION BY state, year ORDER BY token) AS prev_token
    FROM snaps_m
), names_m AS (
    SELECT table_schema, table_name, list_sort(list(column_name)) AS names_m
    FROM lake_columns
    GROUP BY table_schema, table_name
), labelled_m AS (
    SELECT p.*, coalesce(nc.names_m, []) AS cur_names, coalesce(np.names_m, []) AS prev_names
    FROM pairs_m p
    LEFT JOIN names_m nc ON nc.table_schema = p.state AND nc.table_name = p.table_name
    LEFT JOIN names_m np ON np.table_schema = p.state
         AND np.table_name = 'tmc_metadata_' || lpad(CAST(p.year AS VARCHAR), 4, '0') || '_v' || p.prev_token
), flags_m AS (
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
), proj_m AS (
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
    JOIN snaps_m s ON r.table_schema = s.state AND r.table_name = s.table_name AND s.table_exists
    LEFT JOIN flags_m f ON f.table_schema = s.state AND f.table_name = s.table_name
), cmp_m AS (
    SELECT state, year, token, prev_token FROM labelled_m
    WHERE prev_token IS NOT NULL AND cur_names = prev_names
), prev_side_m AS (
    SELECT c.state AS pair_state, c.year AS pair_year, c.token AS pair_token, p.* EXCLUDE (state, year, token)
    FROM cmp_m c JOIN proj_m p ON p.state = c.state AND p.year = c.year AND p.token = c.prev_token
), cur_side_m AS (
    SELECT c.state AS pair_state, c.year AS pair_year, c.token AS pair_token, p.* EXCLUDE (state, year, token)
    FROM cmp_m c JOIN proj_m p ON p.state = c.state AND p.year = c.year AND p.token = c.token
), removed_m AS (
    SELECT pair_state, pair_year, pair_token, count(*) AS n
    FROM (SELECT * FROM prev_side_m EXCEPT ALL SELECT * FROM cur_side_m)
    GROUP BY ALL
), added_m AS (
    SELECT pair_state, pair_year, pair_token, count(*) AS n
    FROM (SELECT * FROM cur_side_m EXCEPT ALL SELECT * FROM prev_side_m)
    GROUP BY ALL
)
SELECT l.state, l.year, l.token, l.prev_token,
       CASE WHEN l.prev_token IS NULL THEN 'INITIAL_VERSION'
            WHEN l.cur_names <> l.prev_names THEN 'SCHEMA_CHANGED'
            WHEN coalesce(r.n, 0) > 0 THEN 'DATA_CHANGED'
            ELSE 'UNCHANGED' END AS previous_version_comparison,
       CAST(CASE WHEN l.prev_token IS NULL OR l.cur_names <> l.prev_names THEN 0 ELSE coalesce(r.n, 0) END AS BIGINT) AS n_removed,
       CAST(CASE WHEN l.prev_token IS NULL OR l.cur_names <> l.prev_names THEN 0 ELSE coalesce(a.n, 0) END AS BIGINT) AS n_added
FROM labelled_m l
LEFT JOIN removed_m r ON r.pair_state = l.state AND r.pair_year = l.year AND r.pair_token = l.token
LEFT JOIN added_m a ON a.pair_state = l.state AND a.pair_year = l.year AND a.pair_token = l.token
), snaps_keyed_m AS (
    SELECT DISTINCT table_schema AS state,
           CAST(substr(table_name, 14, 4) AS SMALLINT) AS year,
           substr(table_name, 20, 14) AS token,
           table_name AS listed_name
    FROM lake_files
    WHERE regexp_full_match(table_schema, '[a-z]{2}')
      AND regexp_matches(table_name, '^tmc_metadata_[0-9]{4}_v')
), snaps_m AS (
    SELECT state, year, token,
           'tmc_metadata_' || lpad(CAST(year AS VARCHAR), 4, '0') || '_v' || token AS table_name,
           bool_or(listed_name = 'tmc_metadata_' || lpad(CAST(year AS VARCHAR), 4, '0') || '_v' || token) AS table_exists
    FROM snaps_keyed_m
    GROUP BY state, year, token
), numbered_m AS (
    SELECT s.*, CAST(dense_rank() OVER (PARTITION BY state ORDER BY year) - 1 AS VARCHAR) AS version
    FROM snaps_m s
), codes_m AS (SELECT state, min(state_code) AS state_code FROM fips_codes GROUP BY state),
new_rows_m AS (
    SELECT n.state, n.year, n.token,
           (SELECT min(id) FROM registry_sources WHERE name = 'PROBE:TMC_METADATA') AS source_id,
           'TABULAR' AS data_type, 'YEAR' AS interval_version, c.state_code AS geography_version,
           n.version, CAST(NULL AS VARCHAR) AS source_url, 'CATALOG_TEAM' AS publisher,
           '"' || n.state || '".' || n.table_name AS data_table, CAST(NULL AS VARCHAR) AS download_url,
           CAST(NULL AS VARCHAR) AS tiles_url,
           make_date(n.year, 1, 1) AS start_date, make_date(n.year, 12, 31) AS end_date,
           strptime(upper(n.token), '%Y%m%d%H%M%S') AS last_updated,
           json_object('previous_version_comparison', l.previous_version_comparison)::VARCHAR AS statistics
    FROM numbered_m n
    JOIN labels_m l USING (state, year, token)
    LEFT JOIN codes_m c ON c.state = n.state
),
n_ident AS (SELECT count(*) AS n FROM new_rows_i),
start AS (SELECT coalesce(max(id), 0) AS m FROM registry_views)
SELECT * FROM registry_views
UNION ALL
SELECT CAST((SELECT m FROM start) + row_number() OVER (ORDER BY state, year, token) AS BIGINT) AS id, source_id, data_type, interval_version, geography_version, version, source_url, publisher, data_table, download_url, tiles_url, start_date, end_date, last_updated, statistics
FROM new_rows_i
UNION ALL
SELECT CAST((SELECT m FROM start) + (SELECT n FROM n_ident)
            + row_number() OVER (ORDER BY state, year, token) AS BIGINT) AS id, source_id, data_type, interval_version, geography_version, version, source_url, publisher, data_table, download_url, tiles_url, start_date, end_date, last_updated, statistics
FROM new_rows_m
