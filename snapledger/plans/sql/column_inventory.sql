-- Declared columns of listed tables, renumbered densely in position order.
SELECT c.table_schema, c.table_name, c.column_name, c.column_type, c.column_not_null,
       CAST(row_number() OVER (PARTITION BY c.table_schema, c.table_name
                               ORDER BY c.column_number, c.column_name) AS INTEGER) AS column_number
FROM lake_columns c
WHERE EXISTS (SELECT 1 FROM lake_files f
              WHERE f.table_schema = c.table_schema AND f.table_name = c.table_name)
