WITH parsed AS (
    SELECT materialnumber, alternateunitofmeasure, countrycode,
        [CASE WHEN regexp_full_match(t, ' *-?[0-9]{1,12}([.,][0-9]{1,6})? *')
            THEN CAST(replace(trim(t), ',', '.') AS DOUBLE) END
            FOR t IN [grossweight, conversionfactor, dimensions_weightgross]] AS n,
        [CASE u WHEN 'KG' THEN 1e0 WHEN 'G' THEN 1e-3 WHEN 'LB' THEN 0.45359237e0 END
            FOR u IN [uom_weightunit, dimensions_weightunit]] AS kg
    FROM unit_target)
SELECT materialnumber, alternateunitofmeasure, countrycode, n[1] * kg[1] AS stated_kg,
    n[2] * (n[3] * kg[2]) AS expected_kg, stated_kg / nullif(expected_kg, 0) AS ratio
FROM parsed
WHERE n[1] > 0 AND n[2] > 0 AND n[3] > 0 AND round(ratio, 6) NOT BETWEEN 0.75 AND 1.25
