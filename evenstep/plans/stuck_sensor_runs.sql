-- The runs of ten or more consecutive lines with the same finite value, per axis (DuckDB).
WITH lines AS (
    SELECT DISTINCT ON (subject_id, file_name, line_no) * FROM walk_samples
), axes AS (
    SELECT *, unnest(['X', 'Y', 'Z']) AS axis, unnest([x_axis, y_axis, z_axis])::DOUBLE AS accel FROM lines
), runs AS (
    SELECT *, line_no - row_number() OVER (PARTITION BY subject_id, file_name, axis, accel ORDER BY line_no) AS run
    FROM axes WHERE isfinite(accel)
)
SELECT subject_id, file_name, axis, min(line_no) AS first_line, max(line_no) AS last_line,
    count(*) AS n_lines, accel + 0 AS accel
FROM runs
GROUP BY subject_id, file_name, axis, runs.accel, run
HAVING count(*) >= 10
