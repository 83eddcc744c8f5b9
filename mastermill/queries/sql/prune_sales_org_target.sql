-- uses: current_docs, entries, chains
WITH backed AS (
    SELECT materialnumber, entry.salesorg, link.distributionchannel
    FROM current_docs JOIN entries USING (doc_id) JOIN chains USING (doc_id)
    WHERE generaldata.deleted IS DISTINCT FROM 'true' AND link.deleted IS DISTINCT FROM 'true')
SELECT *
FROM sales_org_target AS stored
WHERE countrycode <> 'IN'
    OR sales_org = 'NULL'
    OR materialnumber NOT IN (SELECT materialnumber FROM current_docs)
    OR EXISTS (
        SELECT 1 FROM backed
        WHERE backed.materialnumber = stored.materialnumber AND salesorg = sales_org
            AND distributionchannel = sales_distributionchannel)
