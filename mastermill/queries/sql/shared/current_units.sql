-- The first entry of each unit code in each material's current document.
-- uses: current_docs, units
SELECT materialnumber, source, unit.alternateunitofmeasure AS code, unit
FROM current_docs JOIN units USING (doc_id)
WHERE code <> ''
QUALIFY row_number() OVER (PARTITION BY doc_id, code ORDER BY unit_index) = 1
