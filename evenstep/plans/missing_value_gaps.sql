-- The runs of lines that are lost or hold no finite value, per axis (DuckDB).
WITH lines AS (
    SELECT DISTINCT ON (subject_id, file_name, line_no) * FROM walk_samples
), expected AS (
    SELECT subject_id, file_name, unnest(generate_series(1, max(line_no))) AS line_no
    FROM lines GROUP BY subject_id, file_name
), axes AS (
    SELECT *, unnest(['X', 'Y', 'Z']) AS axis, unnest([x_axis, y_axis, z_axis])::DOUBLE AS accel
    FROM expected LEFT JOIN lines USING (subject_id, file_name, line_no)
), missing AS (
    SELECT *, line_no - row_number() OVER (PARTITION BY subject_id, file_name, axis ORDER BY line_no) AS run
    FROM axes WHERE accel IS NULL OR NOT isfinite(accel)
)
SELECT subject_id, file_name, axis, min(line_no) AS first_line, max(line_no) AS last_line,
    count(*) AS n_lines, count(*) - count(received_at) AS n_lost
FROM missing
GROUP BY subject_id, file_name, axis, run
