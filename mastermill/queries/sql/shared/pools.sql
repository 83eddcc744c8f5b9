-- Per document, the key on which it is pooled. Nulls inside a struct are equal.
SELECT doc_id, struct_pack(filename, materialid, materialnumber, source) AS pool
FROM material_docs
