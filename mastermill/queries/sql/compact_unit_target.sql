SELECT * EXCLUDE (filename, countrycode, created_date, last_updated_date),
    first(filename ORDER BY last_updated_date DESC, filename DESC) AS filename, countrycode,
    min(created_date) AS created_date, max(last_updated_date) AS last_updated_date,
    count(*) AS merged_rows
FROM unit_target
GROUP BY ALL
