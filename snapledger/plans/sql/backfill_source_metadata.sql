-- Sources with null metadata filled from the simplified schema of their latest table in 'gis'.
WITH latest AS (
    SELECT source_id, max(data_table) AS data_table FROM registry_views GROUP BY source_id
), split AS (
    SELECT source_id, string_split(replace(data_table, '"', ''), '.')[1] AS table_schema,
           string_split(replace(data_table, '"', ''), '.')[2] AS table_name
    FROM latest WHERE data_table IS NOT NULL
), simplified AS (
    WITH inventory AS (
        SELECT DISTINCT c.* FROM lake_columns c
        JOIN lake_files f ON f.table_schema = c.table_schema AND f.table_name = c.table_name
    ), geo AS (
        SELECT i.table_schema, i.table_name, i.column_name,
               max(n.geojson_type ORDER BY length(n.geojson_type)) AS geojson_type
        FROM inventory i JOIN (SELECT unnest(['Point', 'LineString', 'Polygon', 'MultiPoint', 'MultiLineString',
                       'MultiPolygon', 'Geometry', 'GeometryCollection', 'Feature', 'FeatureCollection']) AS geojson_type) n
          ON regexp_full_match(i.column_type, '.*geometry\(' || n.geojson_type || '.*\)')
        GROUP BY ALL
    ), typed AS (
        SELECT i.table_schema, i.table_name, i.column_name, i.column_number,
               CASE WHEN ends_with(i.column_type, '[]') THEN 'array'
                    WHEN g.geojson_type = 'Geometry' THEN NULL
                    WHEN g.geojson_type IS NOT NULL THEN 'object'
                    WHEN i.column_type = 'boolean' THEN 'boolean'
                    WHEN starts_with(i.column_type, '"char"') OR starts_with(i.column_type, 'character')
                         OR starts_with(i.column_type, 'text') THEN 'string'
                    WHEN starts_with(i.column_type, 'smallint') OR starts_with(i.column_type, 'integer')
                         OR starts_with(i.column_type, 'bigint') OR starts_with(i.column_type, 'smallserial')
                         OR starts_with(i.column_type, 'serial') OR starts_with(i.column_type, 'bigserial') THEN 'integer'
                    WHEN starts_with(i.column_type, 'double precision') OR starts_with(i.column_type, 'numeric')
                         OR starts_with(i.column_type, 'real') THEN 'number'
                    WHEN i.column_type IN ('date', 'timestamp without time zone', 'timestamp with time zone') THEN 'string'
                    ELSE 'object' END AS type
        FROM inventory i LEFT JOIN geo g USING (table_schema, table_name, column_name)
    )
    SELECT table_schema, table_name,
           CAST(to_json(list({'name': column_name, 'type': type, 'desc': NULL} ORDER BY column_number, column_name)) AS VARCHAR)
             AS simplified_schema
    FROM typed
    GROUP BY table_schema, table_name
)
SELECT s.id, s.name, s.update_interval, s.category, s.description, s.statistics,
       coalesce(s.metadata, m.simplified_schema) AS metadata
FROM registry_sources s
LEFT JOIN split l ON l.source_id = s.id AND l.table_schema = 'gis'
LEFT JOIN simplified m ON m.table_schema = l.table_schema AND m.table_name = l.table_name
