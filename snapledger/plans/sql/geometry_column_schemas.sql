-- Geometry columns of listed tables with the longest GeoJSON type name their type text matches.
WITH inventory AS (
    SELECT DISTINCT c.table_schema, c.table_name, c.column_name, c.column_type
    FROM lake_columns c JOIN lake_files f ON f.table_schema = c.table_schema AND f.table_name = c.table_name
), names AS (
    SELECT unnest(['Point', 'LineString', 'Polygon', 'MultiPoint', 'MultiLineString', 'MultiPolygon',
                   'Geometry', 'GeometryCollection', 'Feature', 'FeatureCollection']) AS geojson_type
), matched AS (
    SELECT i.*, n.geojson_type,
           row_number() OVER (PARTITION BY i.table_schema, i.table_name, i.column_name
                              ORDER BY length(n.geojson_type) DESC) AS rk
    FROM inventory i JOIN names n ON regexp_full_match(i.column_type, '.*geometry\(' || n.geojson_type || '.*\)')
)
SELECT table_schema, table_name, column_name, column_type, geojson_type FROM matched WHERE rk = 1
