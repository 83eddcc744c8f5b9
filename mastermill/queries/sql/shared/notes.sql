-- Every sales text.
-- uses: chains
SELECT doc_id, sales_index, chain_index, unnest(link.salestexts) AS note,
    CAST(generate_subscripts(link.salestexts, 1) - 1 AS INT) AS text_index
FROM chains
