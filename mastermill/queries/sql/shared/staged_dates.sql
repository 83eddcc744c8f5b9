-- Every staged date text that names a day.
SELECT raw_value, day
FROM (
    SELECT DISTINCT raw_value,
        CAST(CASE
            WHEN regexp_full_match(raw_value, '[0-9]{8}') THEN try_strptime(raw_value, '%Y%m%d')
            WHEN regexp_full_match(raw_value, '(?s)[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?')
                THEN try_strptime(raw_value[:10], '%Y-%m-%d')
        END AS DATE) AS day
    FROM (
        SELECT unnest([materialrecordcreatedate, materialrecordchangeddate]) AS raw_value
        FROM material_stage))
WHERE day >= DATE '0001-01-01'
