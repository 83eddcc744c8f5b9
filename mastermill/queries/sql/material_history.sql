WITH states AS (
    SELECT materialnumber, source, sent_at, doc_id,
        struct_pack(materialgroup := generaldata.materialgroup,
            crossplantmaterialstatus := generaldata.crossplantmaterialstatus,
            deleted := generaldata.deleted, lifecyclephase := companydata.general.lifecyclephase,
            brandname := attributes.brandname) AS state
    FROM material_docs
    WHERE materialnumber <> '' AND source <> ''),
starts AS (
    SELECT *, state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY materialnumber, source ORDER BY sent_at, doc_id) AS is_start
    FROM states),
periods AS (
    SELECT materialnumber, source, period_no, state, min(sent_at) AS valid_from,
        count(*) AS deliveries
    FROM (
        SELECT *, count(*) FILTER (is_start)
            OVER (PARTITION BY materialnumber, source ORDER BY sent_at, doc_id) AS period_no
        FROM starts)
    GROUP BY ALL)
SELECT materialnumber, source, period_no, valid_from,
    lead(valid_from) OVER (PARTITION BY materialnumber, source ORDER BY period_no) AS valid_to,
    state.*, deliveries
FROM periods
