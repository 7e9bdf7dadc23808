-- What the sales fact says about each line's order, product site and real unit cost.
-- uses: sales_fact_rows, order_delivery_details
WITH statuses AS (
    SELECT src, label.* FROM live_lookups WHERE kind = 'label' AND label.domname = 'STATUS'
    QUALIFY row_id = max(row_id) OVER (PARTITION BY src, label.code)
)
SELECT f.src, f.vbeln, f.posnr, return_flag, f.order_no,
    CASE WHEN o.erdat SIMILAR TO '[0-9]{8}' AND o.erdat >= '0001'
        THEN try_strptime(o.erdat, '%Y%m%d')::DATE END AS order_created_on,
    o.auart AS order_class, s.ddtext AS order_status_text, o.werks AS order_werks, c.name AS order_centre_name,
    a.province AS order_province, a.district AS order_district, p.microsite AS product_microsite,
    CASE WHEN f.src = 'EC' THEN coalesce(if(l.vtweg = '50', f.real_cost / nullif(l.fkimg, 0), b.unit_cost), 0)
    END AS real_unit_cost
FROM sales_fact_rows f
JOIN sales_lines l USING (src, vbeln, posnr)
LEFT JOIN sales_base_ec b USING (vbeln, posnr)
LEFT JOIN products p ON p.src = f.src AND p.matnr = l.matnr
LEFT JOIN live_orders o ON o.src = f.src AND o.vbeln = f.order_no AND o.posnr = f.posnr
LEFT JOIN statuses s ON s.src = f.src AND s.code = o.zzestado
LEFT JOIN latest_centres c ON c.src = f.src AND c.werks = o.werks
LEFT JOIN order_delivery_details a ON a.src = f.src AND a.order_no = f.order_no AND a.web_code = o.bstnk
