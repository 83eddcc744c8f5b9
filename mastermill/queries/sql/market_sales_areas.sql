-- uses: pools, entries, chains
SELECT DISTINCT pool.*, salesorg, link.distributionchannel, link.materialgroupfive,
    link.unitofmeasure AS sales_uom
FROM (
    SELECT pool, salesorg, link
    FROM (SELECT DISTINCT pool, entry.salesorg FROM entries JOIN pools USING (doc_id) WHERE accepted)
    JOIN (SELECT pool, link FROM chains JOIN pools USING (doc_id) WHERE accepted) USING (pool))
