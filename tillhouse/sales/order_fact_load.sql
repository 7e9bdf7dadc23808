-- The order lines entered in the sample period, with their labels.
-- uses: live_orders, live_partners, latest_centres
SELECT o.src, vbeln, posnr, created_on AS order_created_on, order_date, auart AS order_class, zzestado AS order_status,
    nullif(abgru, '') AS rejection_reason, bstnk AS web_code, o.land1, waerk, o.werks, c.name AS centre_name, o.matnr,
    coalesce(grp, grp1) AS product_group, brand,
    CASE
        WHEN order_date <= if(o.src = 'EC', DATE '2022-04-20', DATE '2020-04-20') THEN 'M'
        ELSE coalesce(p.microsite, if(o.src = 'EC', 'M', NULL))
    END AS microsite,
    hex(b.tax_id) AS customer_id, kwmeng::DECIMAL(28, 3) AS qty, netwr::DECIMAL(28, 2) AS net,
    mwsbp::DECIMAL(28, 2) AS tax, wavwr::DECIMAL(28, 2) AS cost
FROM live_orders o
LEFT JOIN latest_centres c ON c.src = o.src AND c.werks = o.werks
LEFT JOIN products p ON p.src = o.src AND p.matnr = o.matnr
LEFT JOIN live_partners b ON b.src = o.src AND b.kind = 'CUSTOMER' AND b.partner_no = kunnr
WHERE created_on BETWEEN DATE '2020-01-01' AND DATE '2023-04-30'
