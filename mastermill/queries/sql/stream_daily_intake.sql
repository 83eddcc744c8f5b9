-- uses: scope_failures
SELECT CAST(sent_at AS DATE) AS sent_day, source, count(*) AS documents,
    count(*) FILTER (failure IS NULL) AS in_scope,
    count(*) FILTER (coalesce(materialnumber, '') = '') AS keyless,
    count(*) FILTER (arrived_at > sent_at + INTERVAL 24 HOURS) AS late
FROM material_docs JOIN scope_failures USING (doc_id)
GROUP BY ALL
