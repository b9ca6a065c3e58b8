-- Segments in only one of the newest identification and metadata snapshots.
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
i AS (SELECT DISTINCT n.state, n.year, r.tmc FROM tmc_identification_rows r
      JOIN isn_newest n ON r.table_schema = n.state AND r.table_name = n.table_name
      WHERE r.tmc IS NOT NULL AND (n.state, n.year) IN (SELECT (state, year) FROM common)),
m AS (SELECT DISTINCT n.state, n.year, r.tmc FROM tmc_metadata_rows r
      JOIN msn_newest n ON r.table_schema = n.state AND r.table_name = n.table_name
      WHERE r.tmc IS NOT NULL AND (n.state, n.year) IN (SELECT (state, year) FROM common))
SELECT state, year, tmc, 'metadata' AS missing_from FROM (SELECT * FROM i EXCEPT SELECT * FROM m)
UNION ALL
SELECT state, year, tmc, 'identification' AS missing_from FROM (SELECT * FROM m EXCEPT SELECT * FROM i)
