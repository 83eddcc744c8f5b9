-- uses: pools, classes, traits
SELECT pool.*, class_count, char_count, same_parent
FROM (
    SELECT pool,
        count(DISTINCT (doc_id, class_index)) FILTER (classes.accepted) AS class_count,
        count(*) FILTER (traits.accepted) AS char_count,
        count(*) FILTER (classes.accepted AND traits.accepted) > 0 AS same_parent
    FROM pools JOIN classes USING (doc_id) LEFT JOIN traits USING (doc_id, class_index)
    GROUP BY pool)
WHERE class_count > 0 AND char_count > 0
