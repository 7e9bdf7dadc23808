-- The labels and the rate of each billing line.
-- uses: sales_lines, store_assignment_ec, store_assignment_pe, latest_centres, store_catalog_load, rate_catalog_load
WITH assigned AS (SELECT 'EC' AS src, * FROM store_assignment_ec UNION ALL SELECT 'PE', * FROM store_assignment_pe),
stores AS (
    SELECT src, werks, lgort, max(name) AS name, max(store_type) FILTER (store_type <> 'NO DEFINIDO') AS store_type
    FROM store_catalog_load GROUP BY ALL
)
SELECT l.src, l.vbeln, l.posnr, c.name AS centre_name, c.concept, s.name AS store_name,
    coalesce(s.store_type, c.concept) AS store_type, coalesce(p.grp, p.grp1) AS product_group,
    if(product_group = 'S', 'SERVICIOS', p.grp_name) AS group_name, p.brand,
    (
        SELECT arg_max_null(country.landx50, row_id) FROM live_lookups n
        WHERE kind = 'country' AND n.src = l.src AND country.land1 = l.land1
    ) AS country_name,
    if(l.land1 = 'EC', 1, (
        SELECT max(r.rate) FROM rate_catalog_load r WHERE r.land1 = l.land1 AND valid_on = sale_date
    )) AS rate
FROM sales_lines l
JOIN assigned a USING (src, vbeln, posnr)
LEFT JOIN latest_centres c ON c.src = l.src AND c.werks = a.werks
LEFT JOIN stores s ON s.src = l.src AND s.werks = a.werks AND s.lgort = a.lgort
LEFT JOIN products p ON p.src = l.src AND p.matnr = l.matnr
