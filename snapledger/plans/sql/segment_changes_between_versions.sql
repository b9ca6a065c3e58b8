-- Per segment: added, removed or modified between consecutive identification snapshots.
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
), prev_side AS (
    SELECT c.state AS pair_state, c.year AS pair_year, c.token AS pair_token, s.tmc, s.road, s.direction, s.intersection, s.state_abbr, s.county, s.zip, s.start_latitude, s.start_longitude, s.end_latitude, s.end_longitude, s.miles, s.road_order, s.f_system, s.faciltype, s.thrulanes, s.aadt, s.nhs, s.isprimary, s.route_numbers, s.active_start_date, s.active_end_date, s.nhs_pct
    FROM cmp c JOIN scanned s ON s.state = c.state AND s.year = c.year AND s.token = c.prev_token
), cur_side AS (
    SELECT c.state AS pair_state, c.year AS pair_year, c.token AS pair_token, s.tmc, s.road, s.direction, s.intersection, s.state_abbr, s.county, s.zip, s.start_latitude, s.start_longitude, s.end_latitude, s.end_longitude, s.miles, s.road_order, s.f_system, s.faciltype, s.thrulanes, s.aadt, s.nhs, s.isprimary, s.route_numbers, s.active_start_date, s.active_end_date, s.nhs_pct
    FROM cmp c JOIN scanned s ON s.state = c.state AND s.year = c.year AND s.token = c.token
), differing AS (
    SELECT DISTINCT pair_state, pair_year, pair_token, tmc FROM (
        (SELECT * FROM prev_side EXCEPT ALL SELECT * FROM cur_side)
        UNION ALL
        (SELECT * FROM cur_side EXCEPT ALL SELECT * FROM prev_side))
), presence AS (
    SELECT d.*,
           EXISTS (SELECT 1 FROM prev_side x WHERE x.pair_state = d.pair_state AND x.pair_year = d.pair_year
                   AND x.pair_token = d.pair_token AND x.tmc IS NOT DISTINCT FROM d.tmc) AS in_prev,
           EXISTS (SELECT 1 FROM cur_side x WHERE x.pair_state = d.pair_state AND x.pair_year = d.pair_year
                   AND x.pair_token = d.pair_token AND x.tmc IS NOT DISTINCT FROM d.tmc) AS in_cur
    FROM differing d
), changed AS (
    SELECT pair_state, pair_year, pair_token, tmc, 'road' AS column_name FROM (
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, road FROM prev_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, road FROM cur_side)
        UNION
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, road FROM cur_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, road FROM prev_side))
    UNION ALL
    SELECT pair_state, pair_year, pair_token, tmc, 'direction' AS column_name FROM (
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, direction FROM prev_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, direction FROM cur_side)
        UNION
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, direction FROM cur_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, direction FROM prev_side))
    UNION ALL
    SELECT pair_state, pair_year, pair_token, tmc, 'intersection' AS column_name FROM (
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, intersection FROM prev_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, intersection FROM cur_side)
        UNION
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, intersection FROM cur_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, intersection FROM prev_side))
    UNION ALL
    SELECT pair_state, pair_year, pair_token, tmc, 'state' AS column_name FROM (
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, state_abbr FROM prev_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, state_abbr FROM cur_side)
        UNION
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, state_abbr FROM cur_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, state_abbr FROM prev_side))
    UNION ALL
    SELECT pair_state, pair_year, pair_token, tmc, 'county' AS column_name FROM (
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, county FROM prev_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, county FROM cur_side)
        UNION
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, county FROM cur_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, county FROM prev_side))
    UNION ALL
    SELECT pair_state, pair_year, pair_token, tmc, 'zip' AS column_name FROM (
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, zip FROM prev_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, zip FROM cur_side)
        UNION
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, zip FROM cur_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, zip FROM prev_side))
    UNION ALL
    SELECT pair_state, pair_year, pair_token, tmc, 'start_latitude' AS column_name FROM (
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, start_latitude FROM prev_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, start_latitude FROM cur_side)
        UNION
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, start_latitude FROM cur_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, start_latitude FROM prev_side))
    UNION ALL
    SELECT pair_state, pair_year, pair_token, tmc, 'start_longitude' AS column_name FROM (
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, start_longitude FROM prev_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, start_longitude FROM cur_side)
        UNION
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, start_longitude FROM cur_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, start_longitude FROM prev_side))
    UNION ALL
    SELECT pair_state, pair_year, pair_token, tmc, 'end_latitude' AS column_name FROM (
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, end_latitude FROM prev_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, end_latitude FROM cur_side)
        UNION
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, end_latitude FROM cur_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, end_latitude FROM prev_side))
    UNION ALL
    SELECT pair_state, pair_year, pair_token, tmc, 'end_longitude' AS column_name FROM (
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, end_longitude FROM prev_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, end_longitude FROM cur_side)
        UNION
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, end_longitude FROM cur_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, end_longitude FROM prev_side))
    UNION ALL
    SELECT pair_state, pair_year, pair_token, tmc, 'miles' AS column_name FROM (
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, miles FROM prev_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, miles FROM cur_side)
        UNION
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, miles FROM cur_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, miles FROM prev_side))
    UNION ALL
    SELECT pair_state, pair_year, pair_token, tmc, 'road_order' AS column_name FROM (
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, road_order FROM prev_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, road_order FROM cur_side)
        UNION
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, road_order FROM cur_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, road_order FROM prev_side))
    UNION ALL
    SELECT pair_state, pair_year, pair_token, tmc, 'f_system' AS column_name FROM (
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, f_system FROM prev_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, f_system FROM cur_side)
        UNION
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, f_system FROM cur_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, f_system FROM prev_side))
    UNION ALL
    SELECT pair_state, pair_year, pair_token, tmc, 'faciltype' AS column_name FROM (
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, faciltype FROM prev_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, faciltype FROM cur_side)
        UNION
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, faciltype FROM cur_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, faciltype FROM prev_side))
    UNION ALL
    SELECT pair_state, pair_year, pair_token, tmc, 'thrulanes' AS column_name FROM (
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, thrulanes FROM prev_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, thrulanes FROM cur_side)
        UNION
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, thrulanes FROM cur_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, thrulanes FROM prev_side))
    UNION ALL
    SELECT pair_state, pair_year, pair_token, tmc, 'aadt' AS column_name FROM (
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, aadt FROM prev_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, aadt FROM cur_side)
        UNION
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, aadt FROM cur_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, aadt FROM prev_side))
    UNION ALL
    SELECT pair_state, pair_year, pair_token, tmc, 'nhs' AS column_name FROM (
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, nhs FROM prev_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, nhs FROM cur_side)
        UNION
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, nhs FROM cur_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, nhs FROM prev_side))
    UNION ALL
    SELECT pair_state, pair_year, pair_token, tmc, 'isprimary' AS column_name FROM (
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, isprimary FROM prev_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, isprimary FROM cur_side)
        UNION
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, isprimary FROM cur_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, isprimary FROM prev_side))
    UNION ALL
    SELECT pair_state, pair_year, pair_token, tmc, 'route_numbers' AS column_name FROM (
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, route_numbers FROM prev_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, route_numbers FROM cur_side)
        UNION
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, route_numbers FROM cur_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, route_numbers FROM prev_side))
    UNION ALL
    SELECT pair_state, pair_year, pair_token, tmc, 'active_start_date' AS column_name FROM (
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, active_start_date FROM prev_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, active_start_date FROM cur_side)
        UNION
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, active_start_date FROM cur_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, active_start_date FROM prev_side))
    UNION ALL
    SELECT pair_state, pair_year, pair_token, tmc, 'active_end_date' AS column_name FROM (
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, active_end_date FROM prev_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, active_end_date FROM cur_side)
        UNION
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, active_end_date FROM cur_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, active_end_date FROM prev_side))
    UNION ALL
    SELECT pair_state, pair_year, pair_token, tmc, 'nhs_pct' AS column_name FROM (
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, nhs_pct FROM prev_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, nhs_pct FROM cur_side)
        UNION
        (SELECT DISTINCT pair_state, pair_year, pair_token, tmc, nhs_pct FROM cur_side
         EXCEPT SELECT DISTINCT pair_state, pair_year, pair_token, tmc, nhs_pct FROM prev_side))
)
SELECT p.pair_state AS state, p.pair_year AS year, p.pair_token AS token, c.prev_token, p.tmc,
       CASE WHEN NOT p.in_prev THEN 'added' WHEN NOT p.in_cur THEN 'removed' ELSE 'modified' END AS change,
       CASE WHEN p.in_prev AND p.in_cur THEN
            coalesce((SELECT list_sort(list(DISTINCT k.column_name)) FROM changed k
                      WHERE k.pair_state = p.pair_state AND k.pair_year = p.pair_year
                        AND k.pair_token = p.pair_token AND k.tmc IS NOT DISTINCT FROM p.tmc), [])
            ELSE [] END AS changed_columns
FROM presence p JOIN cmp c ON c.state = p.pair_state AND c.year = p.pair_year AND c.token = p.pair_token
