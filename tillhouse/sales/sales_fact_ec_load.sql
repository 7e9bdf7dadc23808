-- The EC sales fact, put together from the results of its single rules.
-- uses: sales_base_ec, store_assignment_ec, sales_parties_ec, cost_cascade_ec, ledger_real_cost, web_cost_ec
-- uses: invoice_order_link, returns_double_entry, microsite_attribution, sales_labels
SELECT vbeln, posnr, return_flag, b.sale_date, booked_on, matnr, waerk, a.werks, a.lgort, centre_name, store_type,
    product_group, brand, customer_id, seller_id, order_no, order_status, microsite, rate, qty::DOUBLE AS qty,
    net::DOUBLE AS net, tax::DOUBLE AS tax, (b.net + b.tax)::DOUBLE AS invoice_value, unit_value,
    discount_rate::DOUBLE AS discount_rate, k.cost::DOUBLE AS cost, k.unit_cost::DOUBLE AS unit_cost,
    real_cost::DOUBLE AS real_cost, margin::DOUBLE AS margin, web_cost::DOUBLE AS web_cost,
    web_unit_cost::DOUBLE AS web_unit_cost
FROM returns_double_entry
LEFT JOIN sales_lines USING (src, vbeln, posnr)
LEFT JOIN ledger_real_cost USING (src, vbeln, posnr)
LEFT JOIN invoice_order_link USING (src, vbeln, posnr)
LEFT JOIN microsite_attribution USING (src, vbeln, posnr)
LEFT JOIN sales_labels USING (src, vbeln, posnr)
LEFT JOIN sales_base_ec b USING (vbeln, posnr)
LEFT JOIN store_assignment_ec a USING (vbeln, posnr)
LEFT JOIN sales_parties_ec USING (vbeln, posnr)
LEFT JOIN cost_cascade_ec k USING (vbeln, posnr)
LEFT JOIN web_cost_ec USING (vbeln, posnr)
WHERE src = 'EC' AND b.sale_date BETWEEN DATE '2020-01-01' AND DATE '2023-04-30'
