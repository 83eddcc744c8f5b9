-- Every unit of measure.
SELECT doc_id, unnest(unitsofmeasure) AS unit,
    CAST(generate_subscripts(unitsofmeasure, 1) - 1 AS INT) AS unit_index
FROM material_docs
