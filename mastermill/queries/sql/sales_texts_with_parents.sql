-- uses: entries, chains, notes
SELECT doc_id, sales_index, chain_index, text_index, materialnumber, source, entry.salesorg,
    link.distributionchannel, link.materialgroupfive, link.unitofmeasure AS sales_uom,
    note.text AS sales_text, note.language AS sales_language, note.linenumber
FROM material_docs
JOIN entries USING (doc_id)
LEFT JOIN chains USING (doc_id, sales_index)
LEFT JOIN notes USING (doc_id, sales_index, chain_index)
