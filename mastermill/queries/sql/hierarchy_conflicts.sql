WITH nodes AS (
    SELECT depth, codes[depth + 1] AS code, nullif(codes[depth], '') AS parent,
        nullif(texts[depth], '') AS label
    FROM (
        SELECT CAST(unnest(range(1, 7)) AS INT) AS depth,
            [NULL, producthierarchylevel1, producthierarchylevel2, producthierarchylevel3,
                producthierarchylevel4, producthierarchylevel5, producthierarchylevel6] AS codes,
            list_value(*COLUMNS('producthierarchylevel.text')) AS texts
        FROM material_target)
    WHERE code <> '')
SELECT depth, code,
    first(parent ORDER BY parent_votes DESC, parent) AS parent_code,
    first(label ORDER BY label_votes DESC, label) AS code_text,
    count(*) AS material_count, count(DISTINCT parent) AS parent_count,
    count(DISTINCT label) AS text_count, parent_count > 1 OR text_count > 1 AS conflicting
FROM (
    SELECT *, count(parent) OVER (PARTITION BY depth, code, parent) AS parent_votes,
        count(label) OVER (PARTITION BY depth, code, label) AS label_votes
    FROM nodes)
GROUP BY depth, code
