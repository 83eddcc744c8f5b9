SELECT kind, field_value, count(*) AS count_estimate,
    (SELECT count(*) FROM material_docs) AS total_documents
FROM (
    SELECT unnest(['material', 'brand', 'editor']) AS kind,
        unnest([materialnumber, attributes.brandcode, updated.userid]) AS field_value
    FROM material_docs)
WHERE field_value <> ''
GROUP BY kind, field_value
HAVING 100 * count(*) >= (SELECT count(*) FROM material_docs)
