-- uses: pools, classes, traits
SELECT DISTINCT pool.*, class.name AS clsfic_name, class.type AS clsfic_type,
    class.status AS clsfic_status, trait.name AS clsfic_char_name, trait.value AS clsfic_char_value,
    trait.description AS clsfic_char_desc
FROM (
    SELECT pool, class, trait
    FROM (SELECT pool, class FROM classes JOIN pools USING (doc_id))
    LEFT JOIN (SELECT DISTINCT pool, trait FROM traits JOIN pools USING (doc_id)) USING (pool))
