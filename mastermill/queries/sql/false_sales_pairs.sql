-- uses: current_docs, entries, chains
SELECT materialnumber, source, entry.salesorg, link.distributionchannel,
    count(*) FILTER (bool_or(own_org = entry.salesorg))
        OVER (PARTITION BY materialnumber, source) AS true_pairs
FROM current_docs JOIN entries USING (doc_id) JOIN chains USING (doc_id)
WHERE entries.accepted AND chains.accepted
GROUP BY materialnumber, source, entry.salesorg, link.distributionchannel
QUALIFY bool_or(own_org = entry.salesorg) IS NOT TRUE
