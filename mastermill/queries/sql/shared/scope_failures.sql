-- Per document, the first scope test that it fails; null if it is in scope.
SELECT doc_id,
    CASE
        WHEN source = '08' THEN CASE
            WHEN coalesce(generaldata.materialtype, '') <> 'FERT' THEN 'material_type'
            WHEN generaldata.materialgroup IN ('F0000014', 'F0000015', '70141702', 'GS010', 'GI010',
                'GU010', 'GFP50', 'GF010', 'GT010', 'GCP50') THEN 'material_group'
        END
        WHEN source = 'BC' THEN CASE
            WHEN coalesce(generaldata.materialtype, '') NOT IN ('YBIO', 'YK', 'YV')
                THEN 'material_type'
            WHEN coalesce(generaldata.crossplantmaterialstatus, '') NOT IN ('4', '7', '8', '9')
                THEN 'plant_status'
            WHEN generaldata.baseunitofmeasure = 'ST' THEN 'base_unit'
            WHEN generaldata.producthierarchylevel5 IN ('5800', '0128') THEN 'hierarchy'
        END
        ELSE 'source'
    END AS failure
FROM material_docs
