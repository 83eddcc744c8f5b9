-- uses: current_docs, identity_groups
WITH members AS (
    SELECT group_number, group_source, group_size, doc_id,
        row_number() OVER (ORDER BY sent_at, doc_id) AS turn,
        nullif(list_filter(materialdescriptions, lambda d: d.language = 'EN')[1].description, '')
            AS material_desc,
        nullif(generaldata.materialgroup, '') AS materialgroup,
        nullif(generaldata.crossplantmaterialstatus, '') AS status,
        nullif(companydata.general.lifecyclephase, '') AS lifecyclephase,
        nullif(attributes.brandname, '') AS brandname,
        nullif(companydata.packing.packagingcode, '') AS packagingcode
    FROM current_docs JOIN identity_groups USING (materialnumber, source))
SELECT group_number, group_source, group_size,
    arg_max(doc_id, turn) AS lead_doc_id,
    arg_max(material_desc, turn) AS material_desc,
    arg_max(materialgroup, turn) AS materialgroup,
    arg_max(status, turn) AS crossplantmaterialstatus,
    arg_max(lifecyclephase, turn) AS lifecyclephase,
    arg_max(brandname, turn) AS brandname,
    arg_max(packagingcode, turn) AS packagingcode,
    nullif(concat_ws(',',
        CASE WHEN count(DISTINCT brandname) > 1 THEN 'brandname' END,
        CASE WHEN count(DISTINCT status) > 1 THEN 'crossplantmaterialstatus' END,
        CASE WHEN count(DISTINCT lifecyclephase) > 1 THEN 'lifecyclephase' END,
        CASE WHEN count(DISTINCT material_desc) > 1 THEN 'material_desc' END,
        CASE WHEN count(DISTINCT materialgroup) > 1 THEN 'materialgroup' END,
        CASE WHEN count(DISTINCT packagingcode) > 1 THEN 'packagingcode' END), '')
        AS conflicting_columns
FROM members
GROUP BY group_number, group_source, group_size
