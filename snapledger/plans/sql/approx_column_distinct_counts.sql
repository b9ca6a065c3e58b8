-- Null and distinct counts per listed column of every snapshot (exact; estimates must lie within 5%).
SELECT state, year, token, column_name, n_null, n_distinct FROM (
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
), listed AS (
    SELECT s.state, s.year, s.token, c.column_name
    FROM snaps s JOIN lake_columns c ON c.table_schema = s.state AND c.table_name = s.table_name
    WHERE s.table_exists
), stats AS (
    SELECT state, year, token, 'tmc' AS column_name, count(*) AS n_rows, count(*) - count(tmc) AS n_null, count(DISTINCT tmc) AS n_distinct FROM scanned GROUP BY ALL
    UNION ALL
    SELECT state, year, token, 'road' AS column_name, count(*) AS n_rows, count(*) - count(road) AS n_null, count(DISTINCT road) AS n_distinct FROM scanned GROUP BY ALL
    UNION ALL
    SELECT state, year, token, 'direction' AS column_name, count(*) AS n_rows, count(*) - count(direction) AS n_null, count(DISTINCT direction) AS n_distinct FROM scanned GROUP BY ALL
    UNION ALL
    SELECT state, year, token, 'intersection' AS column_name, count(*) AS n_rows, count(*) - count(intersection) AS n_null, count(DISTINCT intersection) AS n_distinct FROM scanned GROUP BY ALL
    UNION ALL
    SELECT state, year, token, 'state' AS column_name, count(*) AS n_rows, count(*) - count(state_abbr) AS n_null, count(DISTINCT state_abbr) AS n_distinct FROM scanned GROUP BY ALL
    UNION ALL
    SELECT state, year, token, 'county' AS column_name, count(*) AS n_rows, count(*) - count(county) AS n_null, count(DISTINCT county) AS n_distinct FROM scanned GROUP BY ALL
    UNION ALL
    SELECT state, year, token, 'zip' AS column_name, count(*) AS n_rows, count(*) - count(zip) AS n_null, count(DISTINCT zip) AS n_distinct FROM scanned GROUP BY ALL
    UNION ALL
    SELECT state, year, token, 'start_latitude' AS column_name, count(*) AS n_rows, count(*) - count(start_latitude) AS n_null, count(DISTINCT start_latitude) AS n_distinct FROM scanned GROUP BY ALL
    UNION ALL
    SELECT state, year, token, 'start_longitude' AS column_name, count(*) AS n_rows, count(*) - count(start_longitude) AS n_null, count(DISTINCT start_longitude) AS n_distinct FROM scanned GROUP BY ALL
    UNION ALL
    SELECT state, year, token, 'end_latitude' AS column_name, count(*) AS n_rows, count(*) - count(end_latitude) AS n_null, count(DISTINCT end_latitude) AS n_distinct FROM scanned GROUP BY ALL
    UNION ALL
    SELECT state, year, token, 'end_longitude' AS column_name, count(*) AS n_rows, count(*) - count(end_longitude) AS n_null, count(DISTINCT end_longitude) AS n_distinct FROM scanned GROUP BY ALL
    UNION ALL
    SELECT state, year, token, 'miles' AS column_name, count(*) AS n_rows, count(*) - count(miles) AS n_null, count(DISTINCT miles) AS n_distinct FROM scanned GROUP BY ALL
    UNION ALL
    SELECT state, year, token, 'road_order' AS column_name, count(*) AS n_rows, count(*) - count(road_order) AS n_null, count(DISTINCT road_order) AS n_distinct FROM scanned GROUP BY ALL
    UNION ALL
    SELECT state, year, token, 'f_system' AS column_name, count(*) AS n_rows, count(*) - count(f_system) AS n_null, count(DISTINCT f_system) AS n_distinct FROM scanned GROUP BY ALL
    UNION ALL
    SELECT state, year, token, 'faciltype' AS column_name, count(*) AS n_rows, count(*) - count(faciltype) AS n_null, count(DISTINCT faciltype) AS n_distinct FROM scanned GROUP BY ALL
    UNION ALL
    SELECT state, year, token, 'thrulanes' AS column_name, count(*) AS n_rows, count(*) - count(thrulanes) AS n_null, count(DISTINCT thrulanes) AS n_distinct FROM scanned GROUP BY ALL
    UNION ALL
    SELECT state, year, token, 'aadt' AS column_name, count(*) AS n_rows, count(*) - count(aadt) AS n_null, count(DISTINCT aadt) AS n_distinct FROM scanned GROUP BY ALL
    UNION ALL
    SELECT state, year, token, 'nhs' AS column_name, count(*) AS n_rows, count(*) - count(nhs) AS n_null, count(DISTINCT nhs) AS n_distinct FROM scanned GROUP BY ALL
    UNION ALL
    SELECT state, year, token, 'isprimary' AS column_name, count(*) AS n_rows, count(*) - count(isprimary) AS n_null, count(DISTINCT isprimary) AS n_distinct FROM scanned GROUP BY ALL
    UNION ALL
    SELECT state, year, token, 'route_numbers' AS column_name, count(*) AS n_rows, count(*) - count(route_numbers) AS n_null, count(DISTINCT route_numbers) AS n_distinct FROM scanned GROUP BY ALL
    UNION ALL
    SELECT state, year, token, 'active_start_date' AS column_name, count(*) AS n_rows, count(*) - count(active_start_date) AS n_null, count(DISTINCT active_start_date) AS n_distinct FROM scanned GROUP BY ALL
    UNION ALL
    SELECT state, year, token, 'active_end_date' AS column_name, count(*) AS n_rows, count(*) - count(active_end_date) AS n_null, count(DISTINCT active_end_date) AS n_distinct FROM scanned GROUP BY ALL
    UNION ALL
    SELECT state, year, token, 'download_timestamp' AS column_name, count(*) AS n_rows, count(*) - count(download_timestamp) AS n_null, count(DISTINCT download_timestamp) AS n_distinct FROM scanned GROUP BY ALL
    UNION ALL
    SELECT state, year, token, 'nhs_pct' AS column_name, count(*) AS n_rows, count(*) - count(nhs_pct) AS n_null, count(DISTINCT nhs_pct) AS n_distinct FROM scanned GROUP BY ALL
)
SELECT l.state, l.year, l.token, l.column_name,
       CAST(coalesce(st.n_rows, 0) AS BIGINT) AS n_rows,
       CAST(coalesce(st.n_null, 0) AS BIGINT) AS n_null,
       CAST(coalesce(st.n_distinct, 0) AS BIGINT) AS n_distinct
FROM listed l
LEFT JOIN stats st USING (state, year, token, column_name)
) profile
