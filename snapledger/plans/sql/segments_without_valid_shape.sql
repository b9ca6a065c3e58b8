-- Segments of each shape year's newest identification snapshot with no valid geometry that year.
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
), checked AS (
    SELECT *, CASE WHEN geojson IS NULL THEN NULL
            WHEN NOT json_valid(geojson) THEN false
            ELSE coalesce(
                json_type(geojson) = 'OBJECT'
                AND json_type(geojson, '$.type') = 'VARCHAR'
                AND json_extract_string(geojson, '$.type') = 'MultiLineString'
                AND json_type(geojson, '$.coordinates') = 'ARRAY'
                AND coalesce(list_bool_and(list_transform(
                        CASE WHEN json_type(geojson, '$.coordinates') = 'ARRAY' THEN CAST(json_extract(geojson, '$.coordinates') AS JSON[]) ELSE [] END,
                        lambda line: json_type(line) = 'ARRAY' AND json_array_length(line) >= 2
                            AND coalesce(list_bool_and(list_transform(CASE WHEN json_type(line) = 'ARRAY' THEN CAST(line AS JSON[]) ELSE [] END,
                                lambda pos: json_type(pos) = 'ARRAY' AND json_array_length(pos) >= 2
                                    AND coalesce(list_bool_and(list_transform(CASE WHEN json_type(pos) = 'ARRAY' THEN CAST(pos AS JSON[]) ELSE [] END,
                                        lambda x: json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'))), true))),
                                true))), true)
                AND (json_extract(geojson, '$.bbox') IS NULL
                     OR (json_type(geojson, '$.bbox') = 'ARRAY' AND json_array_length(geojson, '$.bbox') >= 4
                         AND coalesce(list_bool_and(list_transform(CASE WHEN json_type(geojson, '$.bbox') = 'ARRAY' THEN CAST(json_extract(geojson, '$.bbox') AS JSON[]) ELSE [] END,
                             lambda x: json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'))), true))),
                false)
       END AS is_valid FROM tmc_shapes
), years AS (SELECT DISTINCT shape_year FROM tmc_shapes),
newest AS (
    SELECT * FROM (SELECT s.*, row_number() OVER (PARTITION BY state, year ORDER BY token DESC) AS rk
                   FROM snaps s WHERE table_exists AND year IN (SELECT shape_year FROM years)) WHERE rk = 1
), segments AS (
    SELECT DISTINCT n.state, n.year AS shape_year, r.tmc
    FROM tmc_identification_rows r JOIN newest n ON r.table_schema = n.state AND r.table_name = n.table_name
    WHERE r.tmc IS NOT NULL
)
SELECT g.state, g.shape_year, g.tmc,
       CASE WHEN NOT EXISTS (SELECT 1 FROM checked c WHERE c.tmc = g.tmc AND c.shape_year = g.shape_year)
            THEN 'no_shape' ELSE 'invalid_shape' END AS reason
FROM segments g
WHERE NOT EXISTS (SELECT 1 FROM checked c WHERE c.tmc = g.tmc AND c.shape_year = g.shape_year AND c.is_valid)
