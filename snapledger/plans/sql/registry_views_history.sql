-- Every registration within its source and data table, in order of id, with label and label before.
WITH labelled AS (
    SELECT *, CASE WHEN json_valid(statistics) AND json_type(statistics) = 'OBJECT'
                    AND json_type(statistics, '$.previous_version_comparison') = 'VARCHAR'
                   THEN json_extract_string(statistics, '$.previous_version_comparison') END AS label,
           CASE WHEN data_table IS NULL THEN id END AS alone
    FROM registry_view_runs
), numbered AS (
    SELECT *, row_number() OVER w AS registration_no,
           count(*) OVER (PARTITION BY source_id, data_table, alone) AS n_registrations,
           lag(label) OVER w AS previous_label
    FROM labelled WINDOW w AS (PARTITION BY source_id, data_table, alone ORDER BY id)
)
SELECT source_id, data_table, registration_no, n_registrations, id, label, previous_label,
       registration_no > 1 AND label IS DISTINCT FROM previous_label AS relabelled, last_updated
FROM numbered
