WITH versioned AS (
    SELECT *, try_strptime(regexp_extract(filename, '_([0-9]{14})\.json$', 1), '%Y%m%d%H%M%S') AS stamp,
        CASE WHEN stamp >= TIMESTAMP '0001-01-01' THEN stamp END AS version_at
    FROM landing_files
    WHERE ends_with(filename, '.json'))
SELECT filename, version_at,
    CAST(floor((epoch_us(arrived_at) - epoch_us(version_at)) / 1e6) AS BIGINT) AS delay_seconds,
    EXISTS (
        SELECT 1 FROM versioned AS other
        WHERE other.version_at > own.version_at AND other.arrived_at < own.arrived_at) AS overtaken,
    nullif(first_value(filename) OVER (PARTITION BY body ORDER BY arrived_at, filename), filename)
        AS copy_of,
    strlen(body) AS body_bytes
FROM versioned AS own
