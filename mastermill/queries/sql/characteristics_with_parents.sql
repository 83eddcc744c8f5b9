-- uses: classes, traits
SELECT doc_id, class_index, char_index, materialnumber, source, class.name AS clsfic_name,
    class.type AS clsfic_type, class.status AS clsfic_status, trait.name AS clsfic_char_name,
    trait.value AS clsfic_char_value, trait.description AS clsfic_char_desc
FROM material_docs JOIN classes USING (doc_id) JOIN traits USING (doc_id, class_index)
