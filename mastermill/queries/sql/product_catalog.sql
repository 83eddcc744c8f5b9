WITH offers AS (
    SELECT DISTINCT materialnumber, source, countrycode, sales_org, sales_distributionchannel,
        CASE WHEN sales_unitofmeasure = 'NULL' THEN baseunitofmeasure ELSE sales_unitofmeasure END
            AS selling_unit,
        materialdescription
    FROM material_target JOIN sales_org_target USING (materialnumber, countrycode)
    WHERE deleted IS DISTINCT FROM 'true' AND sales_org <> 'NULL'),
best AS (
    SELECT materialnumber, countrycode, alternateunitofmeasure AS selling_unit, conversionfactor,
        internationalarticlenumber AS barcode, last_updated_date
    FROM unit_target
    QUALIFY row_number() OVER (PARTITION BY materialnumber, countrycode, selling_unit
        ORDER BY last_updated_date DESC, conversionfactor NULLS LAST, barcode NULLS LAST) = 1)
SELECT offers.*, conversionfactor, barcode, last_updated_date IS NOT NULL AS unit_found
FROM offers LEFT JOIN best USING (materialnumber, countrycode, selling_unit)
