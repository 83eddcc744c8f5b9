-- uses: current_docs
WITH RECURSIVE links AS (
    SELECT materialnumber AS reached, source,
        nullif(companydata.general.successormaterial, '') AS successor, true AS delivered
    FROM current_docs),
walks AS (
    SELECT reached AS materialnumber, source, reached, [reached] AS seen FROM links
    UNION ALL
    SELECT materialnumber, source, successor, list_append(seen, successor)
    FROM walks JOIN links USING (reached, source)
    WHERE NOT list_contains(seen, successor))
SELECT materialnumber, source,
    CASE
        WHEN successor IS NOT NULL THEN 'cycle'
        WHEN len(seen) = 1 THEN 'none'
        WHEN delivered THEN 'resolved'
        ELSE 'dangling'
    END AS outcome,
    CASE WHEN successor IS NULL THEN reached END AS final_number,
    CASE WHEN successor IS NULL THEN len(seen) - 1 END AS hops
FROM walks LEFT JOIN links USING (reached, source)
QUALIFY row_number() OVER (PARTITION BY materialnumber, source ORDER BY len(seen) DESC) = 1
