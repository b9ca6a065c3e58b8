-- Existing snapshots that landed after a greater token of their chain had landed.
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
), arrivals AS (
    SELECT s.state, s.year, s.token, min(f.modified_at) AS arrived_at
    FROM snaps s JOIN lake_files f ON f.table_schema = s.state AND f.table_name = s.table_name
    WHERE s.table_exists
    GROUP BY s.state, s.year, s.token
)
SELECT a.state, a.year, a.token, a.arrived_at, min(b.token) AS overtaken_by
FROM arrivals a JOIN arrivals b
  ON a.state = b.state AND a.year = b.year AND b.token > a.token AND b.arrived_at < a.arrived_at
GROUP BY a.state, a.year, a.token, a.arrived_at
