-- uses: current_docs, descriptions
SELECT materialnumber, source, doc_id, sent_at, materialid, generaldata.materialtype,
    generaldata.materialgroup, generaldata.crossplantmaterialstatus, generaldata.deleted,
    description AS material_desc, language AS material_language, first_sent_at, deliveries
FROM current_docs
JOIN (
    SELECT materialnumber, source, min(sent_at) AS first_sent_at, count(*) AS deliveries
    FROM material_docs GROUP BY ALL) USING (materialnumber, source)
LEFT JOIN descriptions USING (doc_id)
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY language IS DISTINCT FROM 'EN', place) = 1
