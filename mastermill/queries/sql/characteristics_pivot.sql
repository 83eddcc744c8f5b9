-- uses: current_docs, traits
WITH firsts AS (
    SELECT doc_id, trait.name AS attribute,
        first(trait.value ORDER BY class_index, char_index) AS value,
        count(DISTINCT trait.value) > 1 AS ambiguous
    FROM traits
    WHERE trait.value <> '' AND trait.name IN ('YCS_BRAND', 'YCS_SMT_BRAND_NAME',
        'Z09_IN_MATERIAL_GROUP', 'SG_PACKAGESIZE', 'SG_BRAND', 'SG_ACRONYMNAME',
        'CROP_PRIMARY_PACKAGE_CONTENTS', 'CROP_PRODUCT_NAME', 'SG_PACKAGETYPE',
        'CROP_PRIMARY_PACKAGE_TYPE')
    GROUP BY ALL)
SELECT materialnumber, source,
    max(value) FILTER (attribute = 'YCS_BRAND') AS ycs_brand,
    max(value) FILTER (attribute = 'YCS_SMT_BRAND_NAME') AS ycs_smt_brand_name,
    max(value) FILTER (attribute = 'Z09_IN_MATERIAL_GROUP') AS z09_in_material_group,
    max(value) FILTER (attribute = 'SG_PACKAGESIZE') AS sg_packagesize,
    max(value) FILTER (attribute = 'SG_BRAND') AS sg_brand,
    max(value) FILTER (attribute = 'SG_ACRONYMNAME') AS sg_acronymname,
    max(value) FILTER (attribute = 'CROP_PRIMARY_PACKAGE_CONTENTS') AS crop_primary_package_contents,
    max(value) FILTER (attribute = 'CROP_PRODUCT_NAME') AS crop_product_name,
    max(value) FILTER (attribute = 'SG_PACKAGETYPE') AS sg_packagetype,
    max(value) FILTER (attribute = 'CROP_PRIMARY_PACKAGE_TYPE') AS crop_primary_package_type,
    CAST(count(*) FILTER (ambiguous) AS INT) AS ambiguous_count
FROM current_docs LEFT JOIN firsts USING (doc_id)
GROUP BY ALL
