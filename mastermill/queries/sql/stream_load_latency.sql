SELECT DISTINCT filename, run_id, ended_at, arrived_at,
    epoch_us(ended_at) - epoch_us(arrived_at) AS latency_micros
FROM landing_files JOIN load_log USING (filename)
WHERE ended_at BETWEEN arrived_at AND arrived_at + INTERVAL 72 HOURS
