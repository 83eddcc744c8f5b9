-- uses: pools, scope_failures, classes, traits, entries, chains, descriptions, units
WITH counted AS (
    SELECT pool,
        count(*) FILTER (kind = 'document') AS scope_docs,
        count(*) FILTER (kind = 'class') AS class_count,
        count(*) FILTER (kind = 'trait') AS char_count,
        count(*) FILTER (kind = 'entry') * count(*) FILTER (kind = 'chain') AS sales_pairs,
        count(*) FILTER (kind = 'description') AS english_count,
        count(*) FILTER (kind = 'unit') AS unit_count
    FROM pools LEFT JOIN (
        SELECT doc_id, 'document' AS kind FROM scope_failures WHERE failure IS NULL
        UNION ALL SELECT doc_id, 'class' FROM classes WHERE accepted
        UNION ALL SELECT doc_id, 'trait' FROM traits WHERE accepted
        UNION ALL SELECT doc_id, 'entry' FROM entries WHERE accepted
        UNION ALL SELECT doc_id, 'chain' FROM chains WHERE accepted
        UNION ALL SELECT doc_id, 'description' FROM descriptions WHERE language = 'EN'
        UNION ALL SELECT doc_id, 'unit' FROM units) USING (doc_id)
    GROUP BY pool)
SELECT pool.*, counted.* EXCLUDE (pool),
    TRY_CAST(CAST(scope_docs AS HUGEINT) * class_count * char_count * greatest(sales_pairs, 1)
        * english_count * greatest(unit_count, 1) AS BIGINT) AS staged_rows
FROM counted
