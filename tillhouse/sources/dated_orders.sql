-- Order lines of every tenant, with their dates read.
SELECT *,
    CASE WHEN erdat SIMILAR TO '[0-9]{8}' AND erdat >= '0001'
        THEN try_strptime(erdat, '%Y%m%d')::DATE END AS created_on,
    CASE
        WHEN bstdk = '00000000' THEN DATE '1900-01-01'
        WHEN bstdk SIMILAR TO '[0-9]{8}' AND bstdk >= '0001' THEN try_strptime(bstdk, '%Y%m%d')::DATE
    END AS order_date
FROM order_lines
