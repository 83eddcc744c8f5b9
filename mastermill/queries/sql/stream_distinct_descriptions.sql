-- uses: descriptions
SELECT DISTINCT materialnumber, source, language, description
FROM material_docs JOIN descriptions USING (doc_id)
