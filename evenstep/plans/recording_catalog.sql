-- Every recording with the parts of its name and its place in pairing order (DuckDB).
WITH recordings AS (
    SELECT 'subject' AS kind, subject_id AS folder_id, file_name, count(DISTINCT line_no) AS n_rows,
        regexp_full_match(file_name, '[LR]_sensor_[0-9]{1,9}\.csv') AS is_well_named
    FROM walk_samples GROUP BY ALL
    UNION ALL
    SELECT 'study', study_id, file_name, count(DISTINCT line_no),
        regexp_full_match(file_name, '[LR]_sensor_(normal|injury)_[0-9]{1,9}\.csv')
    FROM study_samples GROUP BY ALL
), parts AS (
    SELECT kind, folder_id, file_name, n_rows,
        if(is_well_named, file_name[1], NULL) AS side,
        if(is_well_named AND kind = 'study', split_part(file_name, '_', 3), NULL) AS cohort,
        if(is_well_named, try_cast(regexp_extract(file_name, '[0-9]+') AS INTEGER), NULL) AS trial,
        is_well_named AND n_rows > 80 AS is_candidate
    FROM recordings
)
SELECT * EXCLUDE (is_candidate), if(is_candidate, row_number() OVER peers, NULL)::INTEGER AS ordinal
FROM parts
WINDOW peers AS (PARTITION BY kind, folder_id, cohort, side, is_candidate ORDER BY file_name)
