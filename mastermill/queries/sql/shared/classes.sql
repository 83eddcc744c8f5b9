-- Every classification, and whether the default market accepts it.
SELECT doc_id, class_index, class,
    class.type IS DISTINCT FROM '' AND class.status IS DISTINCT FROM '' AS complete,
    complete AND coalesce(class.name, '') IN ('YCS_SMT', 'YCS_BRAND_REPORT', 'Z09_MATERIAL_IN',
        'SG_CORN', 'CROP_CHEM_PRODUCTS') AS accepted
FROM (
    SELECT doc_id, unnest(classifications) AS class,
        CAST(generate_subscripts(classifications, 1) - 1 AS INT) AS class_index
    FROM material_docs)
