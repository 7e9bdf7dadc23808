-- Goods movements of every tenant, with their date read and the live ones marked.
SELECT *,
    (src, mandt) IN (('EC', '300'), ('PE', '400')) AS live,
    if(shkzg = 'H', -1, 1) AS direction,
    CASE
        WHEN budat_mkpf SIMILAR TO '[0-9]{8}' AND budat_mkpf >= '0001' THEN try_strptime(budat_mkpf, '%Y%m%d')::DATE
    END AS posted_on
FROM goods_movements
