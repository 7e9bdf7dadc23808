-- EC sales per month and per step that decided their cost.
-- uses: imputed_costs_ec
SELECT date_trunc('month', sale_date)::DATE AS month_start,
    CASE
        WHEN not_found THEN 'NOT_FOUND'
        WHEN by_price THEN 'MOVING_PRICE'
        WHEN by_stock THEN 'STOCK_COST'
        WHEN no_goods THEN 'NO_GOODS'
        WHEN marked THEN 'PENDING'
        ELSE 'BILLED'
    END AS cost_basis,
    count(*) AS line_count, coalesce(sum(net), 0)::DECIMAL(28, 2) AS net,
    coalesce(sum(costs[1]), 0)::DECIMAL(28, 7) AS cost
FROM imputed_costs_ec GROUP BY ALL
