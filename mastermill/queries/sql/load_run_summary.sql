WITH attempts AS (
    SELECT DISTINCT *, epoch_us(ended_at) - epoch_us(started_at) AS micros,
        EXISTS (
            SELECT 1 FROM load_log AS earlier
            WHERE earlier.filename = own.filename AND earlier.ended_at IS NOT NULL
                AND earlier.started_at < own.started_at) AS loaded_before
    FROM load_log AS own)
SELECT run_id, min(started_at) AS run_start, max(ended_at) AS run_end, count(micros) AS finished,
    count(*) - count(micros) AS stopped, count(micros) FILTER (loaded_before) AS reloads,
    CAST(coalesce(sum(micros), 0) AS BIGINT) AS busy_micros,
    first(filename ORDER BY micros DESC, filename) FILTER (micros IS NOT NULL) AS slowest_file
FROM attempts
GROUP BY run_id
