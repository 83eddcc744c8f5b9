-- uses: current_docs, current_units
WITH sides AS (
    SELECT materialnumber, source, code, unit.conversionfactor AS factor,
        CASE WHEN regexp_full_match(factor, ' *-?[0-9]{1,12}([.,][0-9]{1,6})? *')
            THEN CAST(replace(trim(factor), ',', '.') AS DECIMAL(18, 6)) END AS amount
    FROM current_units
    WHERE materialnumber IN (
        SELECT materialnumber FROM current_docs WHERE source = '08'
        INTERSECT SELECT materialnumber FROM current_docs WHERE source = 'BC'))
SELECT materialnumber, code AS alternateunitofmeasure, a.factor AS factor_08, b.factor AS factor_bc,
    CASE
        WHEN b.source IS NULL THEN 'only_08'
        WHEN a.source IS NULL THEN 'only_bc'
        WHEN a.amount IS NULL OR b.amount IS NULL THEN 'unknown'
        WHEN a.amount = b.amount THEN 'same'
        ELSE 'different'
    END AS verdict
FROM (SELECT * FROM sides WHERE source = '08') AS a
FULL JOIN (SELECT * FROM sides WHERE source = 'BC') AS b USING (materialnumber, code)
