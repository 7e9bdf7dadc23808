-- Document links of the live tenants, with their date read.
SELECT *,
    CASE WHEN erdat SIMILAR TO '[0-9]{8}' AND erdat >= '0001' THEN try_strptime(erdat, '%Y%m%d')::DATE END AS linked_on
FROM doc_flow
WHERE (src, mandt) IN (('EC', '300'), ('PE', '400'))
