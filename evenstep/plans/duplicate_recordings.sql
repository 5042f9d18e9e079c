-- The pairs of recordings with three or more equal stretches of twenty lines (DuckDB).
WITH lines AS (
    SELECT DISTINCT ON (subject_id, file_name, line_no) * FROM walk_samples
), stretches AS (
    SELECT subject_id, file_name, (line_no - 1) // 20 AS stretch,
        list([x_axis, y_axis, z_axis] ORDER BY line_no) AS content,
        count(*) OVER (PARTITION BY subject_id, file_name) AS n_stretches
    FROM lines
    WHERE isfinite(x_axis) AND isfinite(y_axis) AND isfinite(z_axis)
    GROUP BY subject_id, file_name, stretch
    HAVING count(*) = 20 AND count(DISTINCT (x_axis, y_axis, z_axis)) > 1
)
SELECT a.subject_id AS subject_a, a.file_name AS file_a, b.subject_id AS subject_b, b.file_name AS file_b,
    count(*) AS n_shared, count(*) / min(least(a.n_stretches, b.n_stretches)) AS overlap_share
FROM stretches a JOIN stretches b USING (stretch, content)
WHERE (a.subject_id, a.file_name) < (b.subject_id, b.file_name)
GROUP BY ALL
HAVING count(*) >= 3
