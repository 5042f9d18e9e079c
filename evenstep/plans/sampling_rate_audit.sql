-- The steps between the readable times of each recording (DuckDB).
WITH lines AS (
    SELECT DISTINCT ON (subject_id, file_name, line_no) * FROM walk_samples
), timed AS (
    SELECT *, CASE
        WHEN regexp_full_match(time_text, '[0-9]{1,9}\.[0-9]{3}') THEN replace(time_text, '.', '')::BIGINT
        WHEN regexp_full_match(time_text, '([0-9]{2}:){3}[0-9]{3}')
        THEN ((time_text[1:2]::BIGINT * 60 + time_text[4:5]::BIGINT) * 60 + time_text[7:8]::BIGINT) * 1000
            + time_text[10:12]::BIGINT
    END AS time_ms
    FROM lines
), steps AS (
    SELECT *, time_ms - lag(time_ms IGNORE NULLS) OVER (PARTITION BY subject_id, file_name ORDER BY line_no) AS step
    FROM timed
)
SELECT subject_id, file_name, count(*) AS n_rows, count(*) - count(time_ms) AS n_unreadable,
    count(*) FILTER (step <= 0) AS n_backward, median(step) AS median_step_ms, max(step) AS max_step_ms,
    median(step) BETWEEN 95 AND 105 AS is_10hz
FROM steps
GROUP BY subject_id, file_name
