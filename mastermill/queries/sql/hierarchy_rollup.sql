SELECT countrycode, depth,
    CASE WHEN depth >= 1 THEN producthierarchylevel1 END AS level1,
    CASE WHEN depth >= 2 THEN producthierarchylevel2 END AS level2,
    CASE WHEN depth >= 3 THEN producthierarchylevel3 END AS level3,
    CASE WHEN depth >= 4 THEN producthierarchylevel4 END AS level4,
    CASE WHEN depth >= 5 THEN producthierarchylevel5 END AS level5,
    CASE WHEN depth >= 6 THEN producthierarchylevel6 END AS level6,
    count(*) AS material_count, count(*) FILTER (deleted = 'true') AS deleted_count,
    count(DISTINCT brandcode) AS brand_count
FROM (SELECT *, CAST(unnest(range(7)) AS INT) AS depth FROM material_target)
GROUP BY ALL
