-- The values far from the median of their neighbourhood (DuckDB).
WITH lines AS (
    SELECT DISTINCT ON (subject_id, file_name, line_no) * FROM walk_samples
), axes AS (
    SELECT *, unnest(['X', 'Y', 'Z']) AS axis, unnest([x_axis, y_axis, z_axis])::DOUBLE AS accel FROM lines
), neighbourhoods AS (
    SELECT *, list(accel) OVER around AS nearby, median(accel) OVER around AS middle
    FROM axes WHERE isfinite(accel)
    WINDOW around AS (
        PARTITION BY subject_id, file_name, axis ORDER BY line_no ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING
    )
)
SELECT subject_id, file_name, axis, line_no, accel, middle AS local_median,
    list_median([abs(v - middle) FOR v IN nearby]) AS local_mad
FROM neighbourhoods
WHERE abs(accel - middle) > 15 AND abs(accel - middle) > 8 * local_mad
