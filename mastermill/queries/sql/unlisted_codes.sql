-- uses: entries, chains, descriptions, classes, traits
WITH delivered AS (
    SELECT list_name, code, count(*) AS documents
    FROM (
        SELECT doc_id, 'sales_org' AS list_name, entry.salesorg AS code FROM entries
        UNION SELECT doc_id, 'channel', link.distributionchannel FROM chains
        UNION SELECT doc_id, 'language', language FROM descriptions
        UNION SELECT doc_id, 'class_name', class.name FROM classes
        UNION SELECT doc_id, 'char_name', trait.name FROM traits)
    WHERE code <> ''
    GROUP BY ALL),
alphabet AS (SELECT 'abcdefghijklmnopqrstuvwxyz' AS letters)
SELECT countrycode, delivered.list_name, delivered.code, documents,
    bool_or(listed.list_name = delivered.list_name
        AND translate(trim(listed.code, ' '), letters, upper(letters))
            = translate(trim(delivered.code, ' '), letters, upper(letters))) AS near_miss
FROM delivered, market_rules AS listed, alphabet
GROUP BY ALL
HAVING NOT bool_or(listed.list_name = delivered.list_name AND listed.code = delivered.code)
