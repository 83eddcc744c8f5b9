-- uses: current_docs, scope_failures, classes, traits, descriptions
SELECT * FROM (
    SELECT materialnumber, source,
        CASE
            WHEN doc_id IS NULL THEN 'never_sent'
            WHEN generaldata.deleted = 'true' THEN 'deleted'
            WHEN failure IS NOT NULL THEN 'out_of_scope'
            WHEN doc_id NOT IN (SELECT doc_id FROM classes WHERE accepted)
                OR doc_id NOT IN (SELECT doc_id FROM traits WHERE accepted) THEN 'not_classified'
            WHEN doc_id NOT IN (SELECT doc_id FROM descriptions WHERE language = 'EN')
                THEN 'no_description'
        END AS reason,
        updateddate, sent_at AS last_sent_at
    FROM material_target
    LEFT JOIN current_docs USING (materialnumber, source)
    LEFT JOIN scope_failures USING (doc_id)
    WHERE countrycode = 'IN')
WHERE reason IS NOT NULL
