WITH named AS (
    SELECT countrycode, materialnumber, source,
        list_distinct([upper(w) FOR w IN regexp_extract_all(materialdescription, '[A-Za-z0-9]+')])
            AS words
    FROM material_target),
listed AS (SELECT * EXCLUDE (words), len(words) AS size, unnest(words) AS word FROM named)
SELECT countrycode, a.materialnumber AS number_08, b.materialnumber AS number_bc,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM listed AS a JOIN listed AS b USING (countrycode, word)
WHERE a.source = '08' AND b.source = 'BC'
GROUP BY countrycode, number_08, number_bc, a.size, b.size
HAVING similarity >= 0.7
