-- Every distribution chain with its own organisation, and whether the default market accepts it.
-- uses: entries
SELECT doc_id, sales_index, chain_index, own_org, link,
    link.materialgroupfive IS DISTINCT FROM '' AS complete,
    complete AND coalesce(link.distributionchannel, '') IN ('91', '84', '27', '50', '80') AS accepted
FROM (
    SELECT doc_id, sales_index, entry.salesorg AS own_org, unnest(entry.distributionchains) AS link,
        CAST(generate_subscripts(entry.distributionchains, 1) - 1 AS INT) AS chain_index
    FROM entries)
