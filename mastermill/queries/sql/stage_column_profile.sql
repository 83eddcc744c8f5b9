WITH frequencies AS (
    SELECT column_name, column_position, value, count(*) AS n
    FROM (
        SELECT unnest(json_keys(to_json(staged))) AS column_name,
            CAST(unnest(range(1, 87)) AS INT) AS column_position,
            unnest(list_value(*COLUMNS(*))) AS value
        FROM material_stage AS staged)
    GROUP BY ALL)
SELECT column_name, column_position,
    CAST(coalesce(sum(n) FILTER (value IS NULL), 0) AS BIGINT) AS null_count,
    CAST(coalesce(sum(n) FILTER (value = ''), 0) AS BIGINT) AS empty_count,
    count(value) AS distinct_count,
    CAST(max(length(value)) AS INT) AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM frequencies
GROUP BY ALL
