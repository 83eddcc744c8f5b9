WITH orgs AS (
    SELECT materialnumber, countrycode, sales_org,
        list_sort(list_distinct(list(nullif(sales_distributionchannel, 'NULL')))) AS channels
    FROM sales_org_target
    WHERE sales_org <> 'NULL'
    GROUP BY ALL),
pairs AS (
    SELECT DISTINCT materialnumber, countrycode, alternateunitofmeasure AS unit,
        conversionfactor AS factor
    FROM unit_target
    WHERE unit IS NOT NULL)
SELECT materialnumber, source, countrycode, materialdescription,
    coalesce(sales_areas, []) AS sales_areas, coalesce(units, []) AS units
FROM material_target
LEFT JOIN (
    SELECT materialnumber, countrycode,
        list(struct_pack(sales_org, channels) ORDER BY sales_org) AS sales_areas
    FROM orgs GROUP BY ALL) USING (materialnumber, countrycode)
LEFT JOIN (
    SELECT materialnumber, countrycode,
        list(struct_pack(unit, factor) ORDER BY unit, factor NULLS FIRST) AS units
    FROM pairs GROUP BY ALL) USING (materialnumber, countrycode)
