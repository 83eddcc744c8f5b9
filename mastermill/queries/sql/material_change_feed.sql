-- uses: units, chains, descriptions
WITH members AS (
    SELECT doc_id AS holder, 'unit' AS branch, unit.alternateunitofmeasure AS entry_key,
        unit.conversionfactor AS entry_value
    FROM units
    UNION SELECT doc_id, 'sales_area', own_org, link.distributionchannel FROM chains
    UNION SELECT doc_id, 'description', language, description FROM descriptions),
steps AS (
    SELECT doc_id, materialnumber, source, lag(doc_id)
        OVER (PARTITION BY materialnumber, source ORDER BY sent_at, doc_id) AS previous_doc_id
    FROM material_docs
    WHERE materialnumber <> '' AND source <> ''
    QUALIFY previous_doc_id IS NOT NULL)
SELECT doc_id, previous_doc_id, materialnumber, source, branch, entry_key, entry_value,
    CASE WHEN bool_or(holder = doc_id) THEN 'added' ELSE 'removed' END AS change_type
FROM (SELECT *, unnest([doc_id, previous_doc_id]) AS holder FROM steps) JOIN members USING (holder)
GROUP BY ALL
HAVING count(*) = 1
