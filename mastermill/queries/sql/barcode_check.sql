SELECT barcode,
    CASE
        WHEN length(barcode) NOT IN (8, 12, 13, 14) OR regexp_matches(barcode, '[^0-9]')
            THEN 'malformed'
        WHEN trim(barcode, '0') = '' THEN 'placeholder'
        WHEN list_sum([(ascii(barcode[-i]) - 48) * (3 - 2 * (i % 2))
            FOR i IN range(1, length(barcode) + 1)]) % 10 <> 0 THEN 'bad_check_digit'
        ELSE 'valid'
    END AS status,
    unit_rows, material_count, first_material, material_count > 1 AS reused
FROM (
    SELECT internationalarticlenumber AS barcode, count(*) AS unit_rows,
        count(DISTINCT materialnumber) AS material_count, min(materialnumber) AS first_material
    FROM unit_target
    WHERE barcode <> ''
    GROUP BY barcode)
