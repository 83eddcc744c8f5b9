-- uses: scope_failures
SELECT doc_id, materialid, materialnumber, source, generaldata.materialtype,
    generaldata.materialgroup, generaldata.crossplantmaterialstatus, generaldata.baseunitofmeasure,
    generaldata.producthierarchylevel5
FROM material_docs JOIN scope_failures USING (doc_id)
WHERE failure IS NULL
