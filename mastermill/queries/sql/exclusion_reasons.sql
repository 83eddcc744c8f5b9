-- uses: current_docs, scope_failures, classes, traits, descriptions
SELECT materialnumber, source, doc_id,
    CASE
        WHEN failure IS NOT NULL THEN failure
        WHEN doc_id NOT IN (SELECT doc_id FROM classes WHERE accepted) THEN 'classification'
        WHEN doc_id NOT IN (SELECT doc_id FROM traits WHERE accepted) THEN 'characteristic'
        WHEN doc_id NOT IN (SELECT doc_id FROM descriptions WHERE language = 'EN') THEN 'description'
        ELSE 'included'
    END AS reason
FROM current_docs JOIN scope_failures USING (doc_id)
