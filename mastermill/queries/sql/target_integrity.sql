SELECT materialnumber, countrycode, coalesce(m.n, 0) AS material_rows,
    coalesce(s.n, 0) AS sales_rows, coalesce(u.n, 0) AS unit_rows,
    CASE
        WHEN m.n IS NULL THEN 'orphan'
        WHEN m.n > 1 THEN 'shared_number'
        WHEN s.n IS NULL THEN 'no_sales'
        WHEN u.n IS NULL THEN 'no_units'
        WHEN named = 0 THEN 'only_null_units'
    END AS problem
FROM (SELECT materialnumber, countrycode, count(*) AS n FROM material_target GROUP BY ALL) AS m
FULL JOIN (SELECT materialnumber, countrycode, count(*) AS n FROM sales_org_target GROUP BY ALL) AS s
    USING (materialnumber, countrycode)
FULL JOIN (
    SELECT materialnumber, countrycode, count(*) AS n, count(alternateunitofmeasure) AS named
    FROM unit_target GROUP BY ALL) AS u USING (materialnumber, countrycode)
WHERE problem IS NOT NULL
