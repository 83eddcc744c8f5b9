-- The last document of each material.
SELECT *
FROM material_docs
WHERE materialnumber <> '' AND source <> ''
QUALIFY row_number() OVER (
    PARTITION BY materialnumber, source ORDER BY sent_at DESC, doc_id DESC) = 1
