-- Shared attributes where the newest metadata disagrees with the identification file.
WITH isn_keyed AS (
    SELECT DISTINCT table_schema AS state,
           CAST(substr(table_name, 20, 4) AS SMALLINT) AS year,
           substr(table_name, 26, 15) AS token,
           table_name AS listed_name
    FROM lake_files
    WHERE regexp_full_match(table_schema, '[a-z]{2}')
      AND regexp_matches(table_name, '^tmc_identification_[0-9]{4}_v')
), isn AS (
    SELECT state, year, token,
           'tmc_identification_' || lpad(CAST(year AS VARCHAR), 4, '0') || '_v' || token AS table_name,
           bool_or(listed_name = 'tmc_identification_' || lpad(CAST(year AS VARCHAR), 4, '0') || '_v' || token) AS table_exists
    FROM isn_keyed
    GROUP BY state, year, token
), msn_keyed AS (
    SELECT DISTINCT table_schema AS state,
           CAST(substr(table_name, 14, 4) AS SMALLINT) AS year,
           substr(table_name, 20, 14) AS token,
           table_name AS listed_name
    FROM lake_files
    WHERE regexp_full_match(table_schema, '[a-z]{2}')
      AND regexp_matches(table_name, '^tmc_metadata_[0-9]{4}_v')
), msn AS (
    SELECT state, year, token,
           'tmc_metadata_' || lpad(CAST(year AS VARCHAR), 4, '0') || '_v' || token AS table_name,
           bool_or(listed_name = 'tmc_metadata_' || lpad(CAST(year AS VARCHAR), 4, '0') || '_v' || token) AS table_exists
    FROM msn_keyed
    GROUP BY state, year, token
), isn_newest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY state, year ORDER BY token DESC) AS rk
                   FROM isn WHERE table_exists) WHERE rk = 1
), msn_newest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY state, year ORDER BY token DESC) AS rk
                   FROM msn WHERE table_exists) WHERE rk = 1
),
common AS (SELECT state, year FROM isn_newest INTERSECT SELECT state, year FROM msn_newest),
iscan_flags AS (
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
), iscan AS (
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
    JOIN isn_newest s ON r.table_schema = s.state AND r.table_name = s.table_name AND (s.state, s.year) IN (SELECT (state, year) FROM common)
    LEFT JOIN iscan_flags f ON f.table_schema = s.state AND f.table_name = s.table_name
),
mscan_flags AS (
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
), mscan AS (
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
    JOIN msn_newest s ON r.table_schema = s.state AND r.table_name = s.table_name AND (s.state, s.year) IN (SELECT (state, year) FROM common)
    LEFT JOIN mscan_flags f ON f.table_schema = s.state AND f.table_name = s.table_name
),
i AS (SELECT state, year, tmc, max(miles) AS i_miles, max(f_system) AS i_f_system, max(faciltype) AS i_faciltype, max(thrulanes) AS i_thrulanes, max(aadt) AS i_aadt, max(direction) AS i_direction, max(county) AS i_county, max(road) AS i_road FROM iscan WHERE tmc IS NOT NULL GROUP BY ALL HAVING count(*) = 1),
m AS (SELECT state, year, tmc, max(miles) AS m_miles, max(f_system) AS m_f_system, max(faciltype) AS m_faciltype, max(thrulanes) AS m_thrulanes, max(aadt) AS m_aadt, max(direction) AS m_direction, max(county) AS m_county, max(roadname) AS m_roadname FROM mscan WHERE tmc IS NOT NULL GROUP BY ALL HAVING count(*) = 1),
joined AS (SELECT * FROM i JOIN m USING (state, year, tmc))
SELECT state, year, tmc, 'miles' AS attribute FROM joined WHERE i_miles IS DISTINCT FROM m_miles
    UNION ALL
    SELECT state, year, tmc, 'f_system' AS attribute FROM joined WHERE i_f_system IS DISTINCT FROM m_f_system
    UNION ALL
    SELECT state, year, tmc, 'faciltype' AS attribute FROM joined WHERE i_faciltype IS DISTINCT FROM m_faciltype
    UNION ALL
    SELECT state, year, tmc, 'thrulanes' AS attribute FROM joined WHERE i_thrulanes IS DISTINCT FROM m_thrulanes
    UNION ALL
    SELECT state, year, tmc, 'aadt' AS attribute FROM joined WHERE i_aadt IS DISTINCT FROM m_aadt
    UNION ALL
    SELECT state, year, tmc, 'direction' AS attribute FROM joined WHERE i_direction IS DISTINCT FROM m_direction
    UNION ALL
    SELECT state, year, tmc, 'county' AS attribute FROM joined WHERE i_county IS DISTINCT FROM m_county
    UNION ALL
    SELECT state, year, tmc, 'road' AS attribute FROM joined WHERE i_road IS DISTINCT FROM m_roadname
