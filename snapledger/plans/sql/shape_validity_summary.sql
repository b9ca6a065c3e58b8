-- Per shape year: valid, invalid and missing documents and segment coverage.
WITH checked AS (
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
)
SELECT shape_year, CAST(count(*) AS BIGINT) AS n_shapes,
       CAST(count(*) FILTER (WHERE is_valid) AS BIGINT) AS n_valid,
       CAST(count(*) FILTER (WHERE NOT is_valid) AS BIGINT) AS n_invalid,
       CAST(count(*) FILTER (WHERE geojson IS NULL) AS BIGINT) AS n_null,
       CAST(count(DISTINCT tmc) AS BIGINT) AS n_segments,
       CAST(count(DISTINCT tmc) FILTER (WHERE is_valid) AS BIGINT) AS n_segments_valid
FROM checked GROUP BY shape_year
