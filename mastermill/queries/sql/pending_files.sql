SELECT filename, CASE WHEN count(run_id) = 0 THEN 'new' ELSE 'stopped' END AS state,
    count(run_id) AS attempts, max(started_at) AS last_started_at,
    row_number() OVER (ORDER BY regexp_extract(filename, '_([0-9]{14})\.json$', 1), filename)
        AS queue_position
FROM landing_files LEFT JOIN (SELECT DISTINCT * FROM load_log) USING (filename)
WHERE ends_with(filename, '.json')
GROUP BY filename
HAVING count(ended_at) = 0
