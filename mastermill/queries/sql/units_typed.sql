-- uses: units
SELECT doc_id, unit_index, materialnumber, unit.alternateunitofmeasure,
    unit.eaninfo.internationalarticlenumber AS barcode,
    numbers[1] AS conversion_factor, numbers[2] AS unit_volume, numbers[3] AS gross_weight,
    CAST(numbers[3] AS DOUBLE) * CASE unit.weight.weightunit
        WHEN 'KG' THEN 1e0 WHEN 'G' THEN 1e-3 WHEN 'LB' THEN 0.45359237e0 END AS gross_weight_kg,
    CAST(len([t FOR t IN texts IF t <> '']) - list_count(numbers) AS INT) AS bad_values
FROM (
    SELECT doc_id, unit_index, materialnumber, unit,
        [unit.conversionfactor, unit.volume.volume, unit.weight.grossweight] AS texts,
        [CASE WHEN regexp_full_match(t, ' *-?[0-9]{1,12}([.,][0-9]{1,6})? *')
            THEN CAST(replace(trim(t), ',', '.') AS DECIMAL(18, 6)) END FOR t IN texts] AS numbers
    FROM units JOIN material_docs USING (doc_id))
