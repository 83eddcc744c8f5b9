-- uses: current_docs
SELECT materialnumber, source, doc_id, sent_at, name, generaldata.materialgroup,
    generaldata.crossplantmaterialstatus, deliveries
FROM current_docs
JOIN (SELECT materialnumber, source, count(*) AS deliveries FROM material_docs GROUP BY ALL)
    USING (materialnumber, source)
WHERE generaldata.deleted IS DISTINCT FROM 'true'
