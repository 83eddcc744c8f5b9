-- Every sales entry, and whether the default market accepts it.
SELECT doc_id, sales_index, entry,
    coalesce(entry.salesorg, '') IN ('IN01', 'IN07', 'IN09', 'IN81') AS accepted
FROM (
    SELECT doc_id, unnest(sales) AS entry,
        CAST(generate_subscripts(sales, 1) - 1 AS INT) AS sales_index
    FROM material_docs)
