-- The PE rows of the sales fact with Bolivia's current orders in preparation.
-- uses: sales_fact_pe_load, live_orders, rate_catalog_load, web_cost_source_pick
SELECT vbeln, posnr, return_flag, sale_date, booked_on, land1, waerk, matnr, werks, order_status, qty, net, real_cost,
    margin, rate, web_cost
FROM sales_fact_pe_load WHERE order_status IS DISTINCT FROM '02'
UNION ALL
SELECT vbeln, posnr, NULL, created_on, coalesce(order_date, created_on), land1, waerk, matnr, werks, '02', kwmeng,
    netwr, wavwr, netwr - wavwr,
    (SELECT max(rate) FROM rate_catalog_load r WHERE r.land1 = 'BO' AND valid_on = created_on),
    if(year(created_on) >= 2021, kwmeng * (
        SELECT operational_cost FROM web_cost_source_pick w
        WHERE w.src = 'PE' AND w.land1 = 'BO' AND w.matnr = o.matnr AND cost_date = coalesce(order_date, created_on)
    ), 0)
FROM live_orders o WHERE src = 'PE' AND zzestado = '02' AND land1 = 'BO'
