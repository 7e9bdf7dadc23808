-- EC lines after each step of the imputation; `costs` is the pair of cost and unit cost.
-- uses: sales_lines, sales_base_ec, store_assignment_ec, sales_parties_ec, store_catalog_load, latest_centres
-- uses: unit_stock_cost
WITH facts AS (
    SELECT b.*, a.werks, p.grp, b.sale_date >= DATE '2020-09-28' AS recent,
        recent AND p.matnr IS NOT NULL AND s.seller_id IS NOT NULL AS eligible,
        a.lgort IN (
            SELECT lgort FROM store_catalog_load JOIN latest_centres USING (src, werks)
            WHERE src = 'EC' AND vtweg = '50'
        ) AS marked,
        (
            SELECT u.unit_cost FROM unit_stock_cost u WHERE u.matnr = l.matnr AND u.month_end = last_day(b.sale_date)
        ) AS stock,
        (
            SELECT max(amount) FROM cost_feeds f
            WHERE f.src = 'EC' AND feed = 'PRICE' AND f.werks = 'WC03' AND f.matnr = l.matnr AND amount <> 0
        ) AS price
    FROM sales_base_ec b
    JOIN store_assignment_ec a USING (vbeln, posnr)
    JOIN sales_parties_ec s USING (vbeln, posnr)
    JOIN sales_lines l USING (vbeln, posnr)
    LEFT JOIN products p ON p.src = l.src AND p.matnr = l.matnr
    WHERE l.src = 'EC'
),
step1 AS (SELECT *, if(marked, [-1, -1], [cost, unit_cost])::DECIMAL(28, 7)[] AS costs FROM facts),
step2 AS (
    SELECT recent AND costs[1] = -1 AND (qty = 0 OR grp NOT IN ('R', 'C', 'A')) AS no_goods,
        * REPLACE (if(no_goods, [0, 0], costs) AS costs)
    FROM step1
),
step3 AS (
    SELECT eligible AND costs[1] = -1 AND stock IS NOT NULL AS by_stock,
        * REPLACE (if(by_stock, [round(qty * stock, 7), if(qty > 0, stock, -stock)], costs) AS costs)
    FROM step2
),
step4 AS (
    SELECT eligible AND costs[2] IN (-1, 0) AND werks = 'WC03' AND price IS NOT NULL AS by_price,
        * REPLACE (if(by_price, [if(qty IS NULL, costs[1], (qty * price)::DECIMAL(28, 7)), price], costs) AS costs)
    FROM step3
)
SELECT recent AND marked AND costs[1] = -1 AND costs[2] = -1 AS not_found,
    * REPLACE (if(not_found, [0, 0], costs) AS costs)
FROM step4
