-- uses: current_docs, scope_failures, classes, traits, entries, chains, descriptions
WITH hits AS (
    SELECT DISTINCT countrycode, doc_id, list_name, code
    FROM market_rules JOIN (
        SELECT doc_id, 'class_name' AS list_name, class.name AS code FROM classes WHERE complete
        UNION SELECT doc_id, 'char_name', trait.name FROM traits WHERE complete
        UNION SELECT doc_id, 'sales_org', entry.salesorg FROM entries
        UNION SELECT doc_id, 'channel', link.distributionchannel FROM chains WHERE complete
    ) USING (list_name, code)),
described AS (
    SELECT countrycode, doc_id, description, language
    FROM descriptions JOIN market_rules ON list_name = 'language' AND code = language
    QUALIFY row_number() OVER (PARTITION BY countrycode, doc_id ORDER BY place) = 1),
areas AS (
    SELECT countrycode, doc_id, org.code AS salesorg, channel.code AS distributionchannel
    FROM hits AS org JOIN hits AS channel USING (countrycode, doc_id)
    WHERE org.list_name = 'sales_org' AND channel.list_name = 'channel')
SELECT countrycode, materialnumber, source, salesorg, distributionchannel,
    description AS material_desc, language AS material_language
FROM current_docs
JOIN scope_failures USING (doc_id)
JOIN described USING (doc_id)
SEMI JOIN (SELECT * FROM hits WHERE list_name = 'class_name') USING (countrycode, doc_id)
SEMI JOIN (SELECT * FROM hits WHERE list_name = 'char_name') USING (countrycode, doc_id)
LEFT JOIN areas USING (countrycode, doc_id)
WHERE failure IS NULL
