-- Every characteristic, and whether the default market accepts it.
-- uses: classes
SELECT doc_id, class_index, char_index, trait,
    trait.description IS DISTINCT FROM '' AS complete,
    complete AND coalesce(trait.name, '') IN ('YCS_BRAND', 'YCS_SMT_BRAND_NAME',
        'Z09_IN_MATERIAL_GROUP', 'SG_PACKAGESIZE', 'SG_BRAND', 'SG_ACRONYMNAME',
        'CROP_PRIMARY_PACKAGE_CONTENTS', 'CROP_PRODUCT_NAME', 'SG_PACKAGETYPE',
        'CROP_PRIMARY_PACKAGE_TYPE') AS accepted
FROM (
    SELECT doc_id, class_index, unnest(class.characteristics) AS trait,
        CAST(generate_subscripts(class.characteristics, 1) - 1 AS INT) AS char_index
    FROM classes)
