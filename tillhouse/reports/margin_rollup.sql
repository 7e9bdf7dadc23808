-- Margin by year, product group and brand, each line counting once at every depth.
-- uses: dated_sales, ledger_real_cost
WITH levels AS (
    SELECT *, unnest([0, 1, 2, 3]) AS depth
    FROM dated_sales JOIN ledger_real_cost USING (src, vbeln, posnr) LEFT JOIN products USING (src, matnr)
    WHERE net IS NOT NULL
)
SELECT src, waerk, depth, if(depth > 0, sale_year, NULL) AS sale_year,
    if(depth > 1, coalesce(grp, grp1), NULL) AS product_group, if(depth > 2, brand, NULL) AS brand,
    sum(net)::DECIMAL(28, 2) AS net, sum(real_cost)::DECIMAL(28, 2) AS real_cost, sum(margin)::DECIMAL(28, 2) AS margin,
    sum(margin) / nullif(sum(net), 0) AS margin_rate
FROM levels GROUP BY 1, 2, 3, 4, 5, 6
