-- Every description.
SELECT doc_id, place, item.description, item.language
FROM (
    SELECT doc_id, unnest(materialdescriptions) AS item,
        generate_subscripts(materialdescriptions, 1) AS place
    FROM material_docs)
