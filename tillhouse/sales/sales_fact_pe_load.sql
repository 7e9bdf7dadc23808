-- The sales fact of Peru and Bolivia, put together from the results of its single rules.
-- uses: sales_base_pe, store_assignment_pe, cost_cascade_pe, ledger_real_cost, wholesale_split, invoice_order_link
-- uses: returns_double_entry, microsite_attribution, sales_labels, web_cost_source_pick, live_partners
WITH billed AS (
    SELECT src, vbeln, posnr, matnr, waerk, kunag, land1 = 'PE' AND waerk = 'USD' AS restated,
        if(restated, rate, 1) AS factor, n.* EXCLUDE (src, vbeln, posnr)
    FROM sales_lines JOIN sales_labels n USING (src, vbeln, posnr)
    WHERE src = 'PE' AND sale_date BETWEEN DATE '2020-01-01' AND DATE '2023-04-30'
)
SELECT vbeln, posnr, return_flag, sale_date, booked_on, b.land1, l.matnr, if(restated, 'PEN', waerk) AS waerk, werks,
    lgort, centre_name, store_type, product_group, brand, hex(c.tax_id) AS customer_id, order_no, order_status,
    microsite, rate, qty::DOUBLE AS qty, net * factor AS net, gross * factor AS gross, tax * factor AS tax,
    invoice_value * factor AS invoice_value, k.cost * factor AS cost, real_cost * factor AS real_cost,
    margin::DOUBLE AS margin, if(year(sale_date) < 2021, 0, b.qty * reprocess_cost) * factor AS web_cost,
    wholesale_qty::DOUBLE AS wholesale_qty, wholesale_net * factor AS wholesale_net
FROM billed l
LEFT JOIN returns_double_entry USING (src, vbeln, posnr)
LEFT JOIN ledger_real_cost USING (src, vbeln, posnr)
LEFT JOIN invoice_order_link USING (src, vbeln, posnr)
LEFT JOIN microsite_attribution USING (src, vbeln, posnr)
LEFT JOIN sales_base_pe b USING (vbeln, posnr)
LEFT JOIN store_assignment_pe USING (vbeln, posnr)
LEFT JOIN cost_cascade_pe k USING (vbeln, posnr)
LEFT JOIN wholesale_split USING (vbeln, posnr)
LEFT JOIN live_partners c ON c.src = 'PE' AND c.kind = 'CUSTOMER' AND c.partner_no = kunag
LEFT JOIN web_cost_source_pick w ON w.src = 'PE' AND w.land1 = b.land1 AND w.matnr = l.matnr AND w.cost_date = booked_on
