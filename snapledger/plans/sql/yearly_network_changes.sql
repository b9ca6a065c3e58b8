-- Segments and miles per functional class, and how they changed since the state's year before.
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
), newest AS (
    SELECT state, year, max(token) AS token FROM snaps WHERE table_exists GROUP BY state, year
), segments AS (
    SELECT state, year, tmc, max(f_system) AS f_system, coalesce(max(miles), 0) AS miles
    FROM scanned JOIN newest USING (state, year, token) GROUP BY state, year, tmc
), years AS (
    SELECT state, year, lag(year) OVER (PARTITION BY state ORDER BY year) AS prev_year FROM newest
), classes AS (
    SELECT DISTINCT y.state, y.year, y.prev_year, s.f_system
    FROM years y JOIN segments s ON s.state = y.state AND s.year IN (y.year, y.prev_year)
), both_years AS (
    SELECT c.*, n.tmc, n.miles AS now, NULL AS before FROM classes c
    JOIN segments n ON n.state = c.state AND n.year = c.year AND n.f_system IS NOT DISTINCT FROM c.f_system
    WHERE NOT EXISTS (SELECT 1 FROM segments p WHERE p.state = c.state AND p.year = c.prev_year AND p.tmc = n.tmc
                      AND p.f_system IS NOT DISTINCT FROM c.f_system)
), gone AS (
    SELECT c.*, p.tmc, p.miles FROM classes c
    JOIN segments p ON p.state = c.state AND p.year = c.prev_year AND p.f_system IS NOT DISTINCT FROM c.f_system
    WHERE NOT EXISTS (SELECT 1 FROM segments n WHERE n.state = c.state AND n.year = c.year AND n.tmc = p.tmc
                      AND n.f_system IS NOT DISTINCT FROM c.f_system)
)
SELECT c.state, c.year, c.f_system, c.prev_year,
       (SELECT count(*) FROM segments s WHERE s.state = c.state AND s.year = c.year AND s.f_system IS NOT DISTINCT FROM c.f_system) AS n_segments,
       (SELECT coalesce(sum(miles), 0) FROM segments s WHERE s.state = c.state AND s.year = c.year AND s.f_system IS NOT DISTINCT FROM c.f_system) AS miles,
       CASE WHEN c.prev_year IS NOT NULL THEN (SELECT count(*) FROM both_years b WHERE b.state = c.state AND b.year = c.year AND b.f_system IS NOT DISTINCT FROM c.f_system) END AS n_added,
       CASE WHEN c.prev_year IS NOT NULL THEN (SELECT coalesce(sum(now), 0) FROM both_years b WHERE b.state = c.state AND b.year = c.year AND b.f_system IS NOT DISTINCT FROM c.f_system) END AS miles_added,
       CASE WHEN c.prev_year IS NOT NULL THEN (SELECT count(*) FROM gone g WHERE g.state = c.state AND g.year = c.year AND g.f_system IS NOT DISTINCT FROM c.f_system) END AS n_removed,
       CASE WHEN c.prev_year IS NOT NULL THEN (SELECT coalesce(sum(miles), 0) FROM gone g WHERE g.state = c.state AND g.year = c.year AND g.f_system IS NOT DISTINCT FROM c.f_system) END AS miles_removed
FROM classes c
