-- What publishing the raw tables writes for the thirty days up to 2023-04-30.
-- uses: dated_headers, dated_orders, dated_movements, dated_feeds
WITH written(table_name, wave, range_start, rows_written) AS (
    SELECT 'partners', 1, NULL::DATE, count(*) FROM partners
    UNION ALL SELECT 'card_payments', 1, NULL, count(*) FROM card_payments
    UNION ALL SELECT 'order_lines', 1, DATE '2023-03-31', count(*) FROM dated_orders
        WHERE order_date BETWEEN '2023-03-31' AND '2023-04-30'
    UNION ALL SELECT 'billing_headers', 2, DATE '2023-03-31', count(*) FROM dated_headers
        WHERE sale_date BETWEEN '2023-03-31' AND '2023-04-30'
    UNION ALL SELECT 'goods_movements', 2, DATE '2023-03-31', count(*) FROM dated_movements
        WHERE src = 'EC' AND posted_on BETWEEN '2023-03-31' AND '2023-04-30'
    UNION ALL SELECT 'web_orders', 2, NULL, count(*) FROM web_orders
    UNION ALL SELECT 'cost_feeds', 3, DATE '2023-04-30', count(*) FROM dated_feeds WHERE feed_date = '2023-04-30'
    UNION ALL SELECT 'products', 3, NULL, count(*) FROM products
)
SELECT table_name, wave, if(range_start IS NULL, 'FULL', 'INCREMENTAL') AS load_mode, range_start,
    if(range_start IS NULL, NULL, DATE '2023-04-30') AS range_end, rows_written
FROM written
