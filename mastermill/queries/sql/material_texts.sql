-- uses: current_docs, descriptions, chains, notes, classes
SELECT materialnumber, source, texts.* EXCLUDE (doc_id)
FROM current_docs JOIN (
    SELECT doc_id, 'description' AS kind, language, description AS content
    FROM descriptions
    UNION ALL BY NAME
    SELECT doc_id, 'sales_text' AS kind, note.language, note.text AS content, own_org AS salesorg,
        link.distributionchannel, note.linenumber
    FROM chains JOIN notes USING (doc_id, sales_index, chain_index)
    UNION ALL BY NAME
    SELECT doc_id, 'class_text' AS kind, note.language, note.text AS content, clsfic_name
    FROM (SELECT doc_id, class.name AS clsfic_name, unnest(class.longtexts) AS note FROM classes)
) AS texts USING (doc_id)
WHERE content <> ''
