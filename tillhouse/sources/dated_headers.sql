-- Billing headers of every tenant, with their dates read.
SELECT *,
    CASE WHEN fkdat SIMILAR TO '[0-9]{8}' AND fkdat >= '0001' THEN try_strptime(fkdat, '%Y%m%d')::DATE END AS sale_date,
    CASE WHEN erdat SIMILAR TO '[0-9]{8}' AND erdat >= '0001' THEN try_strptime(erdat, '%Y%m%d')::DATE END AS created_on
FROM billing_headers
