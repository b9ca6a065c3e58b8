-- Rows removed and added between consecutive identification snapshots with equal columns.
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
), scanned_flags AS (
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
           bool_or(column_name = 'download_timestamp') AS f_download_timestamp,
           bool_or(column_name = 'nhs_pct') AS f_nhs_pct
    FROM lake_columns
    GROUP BY table_schema, table_name
), scanned AS (
    SELECT s.state, s.year, s.token,
           CASE WHEN coalesce(f.f_tmc, false) THEN r.tmc END AS tmc,
           CASE WHEN coalesce(f.f_road, false) THEN r.road END AS road,
           CASE WHEN coalesce(f.f_direction, false) THEN r.direction END AS direction,
           CASE WHEN coalesce(f.f_intersection, false) THEN r.intersection END AS intersection,
           CASE WHEN coalesce(f.f_state, false) THEN r.state END AS state_abbr,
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
           CASE WHEN coalesce(f.f_download_timestamp, false) THEN r.download_timestamp END AS download_timestamp,
           CASE WHEN coalesce(f.f_nhs_pct, false) THEN r.nhs_pct END AS nhs_pct
    FROM tmc_identification_rows r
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
         AND np.table_name = 'tmc_identification_' || lpad(CAST(p.year AS VARCHAR), 4, '0') || '_v' || p.prev_token
    WHERE p.prev_token IS NOT NULL AND coalesce(nc.names, []) = coalesce(np.names, [])
),
prev_side AS (
    SELECT c.state AS pair_state, c.year AS pair_year, c.token AS pair_token, s.tmc, s.road, s.direction, s.intersection, s.state_abbr, s.county, s.zip, s.start_latitude, s.start_longitude, s.end_latitude, s.end_longitude, s.miles, s.road_order, s.f_system, s.faciltype, s.thrulanes, s.aadt, s.nhs, s.isprimary, s.route_numbers, s.active_start_date, s.active_end_date, s.nhs_pct
    FROM cmp c JOIN scanned s ON s.state = c.state AND s.year = c.year AND s.token = c.prev_token
), cur_side AS (
    SELECT c.state AS pair_state, c.year AS pair_year, c.token AS pair_token, s.tmc, s.road, s.direction, s.intersection, s.state_abbr, s.county, s.zip, s.start_latitude, s.start_longitude, s.end_latitude, s.end_longitude, s.miles, s.road_order, s.f_system, s.faciltype, s.thrulanes, s.aadt, s.nhs, s.isprimary, s.route_numbers, s.active_start_date, s.active_end_date, s.nhs_pct
    FROM cmp c JOIN scanned s ON s.state = c.state AND s.year = c.year AND s.token = c.token
), changes AS (
    SELECT 'removed' AS side, * FROM (SELECT * FROM prev_side EXCEPT ALL SELECT * FROM cur_side)
    UNION ALL
    SELECT 'added' AS side, * FROM (SELECT * FROM cur_side EXCEPT ALL SELECT * FROM prev_side)
), counted AS (
    SELECT *, count(*) AS n FROM changes GROUP BY ALL
), flagged AS (
    SELECT DISTINCT k.*, coalesce(f.f_tmc, false) AS f_tmc, coalesce(f.f_road, false) AS f_road, coalesce(f.f_direction, false) AS f_direction, coalesce(f.f_intersection, false) AS f_intersection, coalesce(f.f_state, false) AS f_state, coalesce(f.f_county, false) AS f_county, coalesce(f.f_zip, false) AS f_zip, coalesce(f.f_start_latitude, false) AS f_start_latitude, coalesce(f.f_start_longitude, false) AS f_start_longitude, coalesce(f.f_end_latitude, false) AS f_end_latitude, coalesce(f.f_end_longitude, false) AS f_end_longitude, coalesce(f.f_miles, false) AS f_miles, coalesce(f.f_road_order, false) AS f_road_order, coalesce(f.f_f_system, false) AS f_f_system, coalesce(f.f_faciltype, false) AS f_faciltype, coalesce(f.f_thrulanes, false) AS f_thrulanes, coalesce(f.f_aadt, false) AS f_aadt, coalesce(f.f_nhs, false) AS f_nhs, coalesce(f.f_isprimary, false) AS f_isprimary, coalesce(f.f_route_numbers, false) AS f_route_numbers, coalesce(f.f_active_start_date, false) AS f_active_start_date, coalesce(f.f_active_end_date, false) AS f_active_end_date, coalesce(f.f_nhs_pct, false) AS f_nhs_pct
    FROM counted k
    JOIN snaps s ON s.state = k.pair_state AND s.year = k.pair_year AND s.token = k.pair_token
    LEFT JOIN scanned_flags f ON f.table_schema = s.state AND f.table_name = s.table_name
)
SELECT x.pair_state AS state, x.pair_year AS year, x.pair_token AS token, c.prev_token, x.side,
       '{' || concat_ws(',', CASE WHEN f_tmc THEN '"tmc":' || coalesce(CAST(to_json(tmc) AS VARCHAR), 'null') END, CASE WHEN f_road THEN '"road":' || coalesce(CAST(to_json(road) AS VARCHAR), 'null') END, CASE WHEN f_direction THEN '"direction":' || coalesce(CAST(to_json(direction) AS VARCHAR), 'null') END, CASE WHEN f_intersection THEN '"intersection":' || coalesce(CAST(to_json(intersection) AS VARCHAR), 'null') END, CASE WHEN f_state THEN '"state":' || coalesce(CAST(to_json(state_abbr) AS VARCHAR), 'null') END, CASE WHEN f_county THEN '"county":' || coalesce(CAST(to_json(county) AS VARCHAR), 'null') END, CASE WHEN f_zip THEN '"zip":' || coalesce(CAST(to_json(zip) AS VARCHAR), 'null') END, CASE WHEN f_start_latitude THEN '"start_latitude":' || coalesce(CAST(to_json(start_latitude) AS VARCHAR), 'null') END, CASE WHEN f_start_longitude THEN '"start_longitude":' || coalesce(CAST(to_json(start_longitude) AS VARCHAR), 'null') END, CASE WHEN f_end_latitude THEN '"end_latitude":' || coalesce(CAST(to_json(end_latitude) AS VARCHAR), 'null') END, CASE WHEN f_end_longitude THEN '"end_longitude":' || coalesce(CAST(to_json(end_longitude) AS VARCHAR), 'null') END, CASE WHEN f_miles THEN '"miles":' || coalesce(CAST(to_json(miles) AS VARCHAR), 'null') END, CASE WHEN f_road_order THEN '"road_order":' || coalesce(CAST(to_json(road_order) AS VARCHAR), 'null') END, CASE WHEN f_f_system THEN '"f_system":' || coalesce(CAST(to_json(f_system) AS VARCHAR), 'null') END, CASE WHEN f_faciltype THEN '"faciltype":' || coalesce(CAST(to_json(faciltype) AS VARCHAR), 'null') END, CASE WHEN f_thrulanes THEN '"thrulanes":' || coalesce(CAST(to_json(thrulanes) AS VARCHAR), 'null') END, CASE WHEN f_aadt THEN '"aadt":' || coalesce(CAST(to_json(aadt) AS VARCHAR), 'null') END, CASE WHEN f_nhs THEN '"nhs":' || coalesce(CAST(to_json(nhs) AS VARCHAR), 'null') END, CASE WHEN f_isprimary THEN '"isprimary":' || coalesce(CAST(to_json(isprimary) AS VARCHAR), 'null') END, CASE WHEN f_route_numbers THEN '"route_numbers":' || coalesce(CAST(to_json(route_numbers) AS VARCHAR), 'null') END, CASE WHEN f_active_start_date THEN '"active_start_date":' || coalesce(CAST(to_json(active_start_date) AS VARCHAR), 'null') END, CASE WHEN f_active_end_date THEN '"active_end_date":' || coalesce(CAST(to_json(active_end_date) AS VARCHAR), 'null') END, CASE WHEN f_nhs_pct THEN '"nhs_pct":' || coalesce(CAST(to_json(nhs_pct) AS VARCHAR), 'null') END) || '}' AS row_json,
       CAST(x.n AS BIGINT) AS n
FROM flagged x JOIN cmp c ON c.state = x.pair_state AND c.year = x.pair_year AND c.token = x.pair_token
