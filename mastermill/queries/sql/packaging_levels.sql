-- uses: current_units
WITH RECURSIVE links AS (
    SELECT materialnumber, source, code AS reached,
        nullif(unit.lowerlevelunitofmeasure, '') AS inside, true AS listed
    FROM current_units),
walks AS (
    SELECT materialnumber, source, reached, [reached] AS seen FROM links
    UNION ALL
    SELECT materialnumber, source, inside, list_append(seen, inside)
    FROM walks JOIN links USING (materialnumber, source, reached)
    WHERE NOT list_contains(seen, inside))
SELECT materialnumber, source, seen[1] AS alternateunitofmeasure,
    CASE WHEN inside IS NOT NULL THEN 'cycle' WHEN listed THEN 'resolved' ELSE 'dangling' END
        AS outcome,
    CASE WHEN outcome = 'resolved' THEN reached END AS innermost_unit,
    CASE WHEN outcome = 'resolved' THEN CAST(len(seen) - 1 AS INT) END AS depth,
    CASE WHEN outcome = 'resolved' THEN array_to_string(seen, '>') END AS unit_path
FROM walks LEFT JOIN links USING (materialnumber, source, reached)
QUALIFY row_number() OVER (PARTITION BY materialnumber, source, seen[1] ORDER BY len(seen) DESC) = 1
