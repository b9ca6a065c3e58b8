-- Per (state, year) chain: snapshots, first and last token and label counts.
SELECT state, year, CAST(count(*) AS BIGINT) AS n_snapshots,
       min(token) AS first_token, max(token) AS last_token,
       CAST(count(*) FILTER (WHERE previous_version_comparison = 'INITIAL_VERSION') AS BIGINT) AS n_initial,
       CAST(count(*) FILTER (WHERE previous_version_comparison = 'UNCHANGED') AS BIGINT) AS n_unchanged,
       CAST(count(*) FILTER (WHERE previous_version_comparison = 'DATA_CHANGED') AS BIGINT) AS n_data_changed,
       CAST(count(*) FILTER (WHERE previous_version_comparison = 'SCHEMA_CHANGED') AS BIGINT) AS n_schema_changed
FROM (
WITH candidates AS (
    SELECT DISTINCT table_schema, table_name
    FROM lake_files
    WHERE regexp_full_match(table_schema, '[a-z]{2}')
      AND regexp_matches(table_name, '^tmc_identification_[0-9]{4}_v')
), keyed AS (
    SELECT table_schema AS state,
           CAST(substr(table_name, 20, 4) AS SMALLINT) AS year,
           substr(table_name, 26, 15) AS token,
           table_name AS listed_name
    FROM candidates
), snaps AS (
    SELECT state, year, token,
           'tmc_identification_' || lpad(CAST(year AS VARCHAR), 4, '0') || '_v' || token AS table_name,
           bool_or(listed_name = 'tmc_identification_' || lpad(CAST(year AS VARCHAR), 4, '0') || '_v' || token) AS table_exists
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
         AND np.table_name = 'tmc_identification_' || lpad(CAST(p.year AS VARCHAR), 4, '0') || '_v' || p.prev_token
), flags AS (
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
), proj AS (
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
) labels
GROUP BY state, year
