-- Accounting items of the live tenants, with their date read.
SELECT *,
    CASE WHEN h_budat SIMILAR TO '[0-9]{8}' AND h_budat >= '0001'
        THEN try_strptime(h_budat, '%Y%m%d')::DATE END AS posted_on
FROM ledger_lines
WHERE (src, mandt) IN (('EC', '300'), ('PE', '400'))
