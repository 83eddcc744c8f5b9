-- uses: staged_dates
SELECT column_name, raw_value,
    CASE
        WHEN raw_value IS NULL THEN 'missing'
        WHEN day IS NULL THEN 'invalid'
        WHEN raw_value NOT LIKE '%-%' THEN 'compact'
        WHEN raw_value LIKE '____-__-__' THEN 'iso_date'
        ELSE 'iso_timestamp'
    END AS date_form,
    day AS parsed_date, count(*) AS staged_rows, count(DISTINCT filename) AS file_count
FROM (
    SELECT filename,
        unnest(['materialrecordcreatedate', 'materialrecordchangeddate']) AS column_name,
        unnest([materialrecordcreatedate, materialrecordchangeddate]) AS raw_value
    FROM material_stage)
LEFT JOIN staged_dates USING (raw_value)
GROUP BY ALL
