-- Left and right recordings matched by position and by trial number (DuckDB).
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
), numbered AS (
    SELECT *, 'ordinal' AS pairing,
        row_number() OVER (PARTITION BY kind, folder_id, cohort, side ORDER BY file_name)::INTEGER AS pair_no
    FROM parts WHERE is_candidate
    UNION ALL
    SELECT *, 'trial', trial
    FROM parts WHERE is_candidate
    QUALIFY row_number() OVER (PARTITION BY kind, folder_id, cohort, side, trial ORDER BY file_name) = 1
)
SELECT kind, folder_id, l.cohort, pairing, pair_no,
    l.file_name AS left_file, r.file_name AS right_file, l.trial = r.trial AS same_trial
FROM numbered l JOIN numbered r USING (kind, folder_id, pairing, pair_no)
WHERE l.side = 'L' AND r.side = 'R' AND l.cohort IS NOT DISTINCT FROM r.cohort
