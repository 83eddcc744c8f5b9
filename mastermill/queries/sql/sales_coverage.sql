SELECT countrycode,
    CAST(grouping(sales_org, sales_distributionchannel, businessgroup) AS INT) AS rolled_up,
    sales_org, sales_distributionchannel, businessgroup,
    count(DISTINCT (materialnumber, source)) AS material_count
FROM sales_org_target JOIN material_target USING (materialnumber, countrycode)
WHERE sales_org <> 'NULL' AND deleted IS DISTINCT FROM 'true'
GROUP BY countrycode, CUBE (sales_org, sales_distributionchannel, businessgroup)
