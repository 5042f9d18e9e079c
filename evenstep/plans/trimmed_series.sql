-- One gap-free series per recording and axis, without its first 80 lines and last 80 values (DuckDB).
WITH lines AS (
    SELECT DISTINCT ON (subject_id, file_name, line_no) * FROM walk_samples
), after_head AS (
    SELECT * FROM lines QUALIFY row_number() OVER (PARTITION BY subject_id, file_name ORDER BY line_no) > 80
), axes AS (
    SELECT *, unnest(['X', 'Y', 'Z']) AS axis, unnest([x_axis, y_axis, z_axis])::DOUBLE AS accel FROM after_head
)
SELECT subject_id, file_name, axis, row_number() OVER (series ORDER BY line_no) - 1 AS pos, line_no, accel
FROM axes
WHERE isfinite(accel)
WINDOW series AS (PARTITION BY subject_id, file_name, axis)
QUALIFY count(*) OVER series >= 93 AND pos < count(*) OVER series - 80
