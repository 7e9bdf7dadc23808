-- Daily sales per centre with their running sums and last year's day.
-- uses: dated_sales
WITH daily AS (
    SELECT src, werks, waerk, sale_date, month_start, sum(coalesce(net, 0))::DECIMAL(28, 2) AS net
    FROM dated_sales WHERE werks IS NOT NULL AND waerk IS NOT NULL GROUP BY ALL
)
SELECT src, werks, waerk, d.sale_date, d.net,
    (sum(e.net) FILTER (e.month_start = d.month_start))::DECIMAL(28, 2) AS month_to_date,
    (sum(e.net) FILTER (d.sale_date - e.sale_date < 28))::DECIMAL(28, 2) AS trailing_28,
    max(e.net) FILTER (d.sale_date - e.sale_date = 364) AS net_last_year,
    (d.net - net_last_year) / if(net_last_year > 0, net_last_year, NULL) AS growth
FROM daily d JOIN daily e USING (src, werks, waerk)
WHERE e.sale_date BETWEEN d.sale_date - 364 AND d.sale_date
GROUP BY 1, 2, 3, 4, 5
