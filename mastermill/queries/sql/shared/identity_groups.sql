-- Each material with the smallest member of the group that numbers and barcodes link it to.
-- uses: current_docs, units
WITH RECURSIVE marks AS (
    SELECT [materialnumber, source] AS member, 'number ' || materialnumber AS mark FROM current_docs
    UNION
    SELECT [materialnumber, source], unit.eaninfo.internationalarticlenumber AS barcode
    FROM current_docs JOIN units USING (doc_id)
    WHERE regexp_full_match(barcode, '[0-9]{8}|[0-9]{12,14}') AND trim(barcode, '0') <> ''),
reach AS (
    SELECT DISTINCT member AS origin, member FROM marks
    UNION
    SELECT origin, linked.member
    FROM reach JOIN marks USING (member) JOIN marks AS linked USING (mark))
SELECT origin[1] AS materialnumber, origin[2] AS source, min(member)[1] AS group_number,
    min(member)[2] AS group_source, count(*) AS group_size
FROM reach
GROUP BY origin
