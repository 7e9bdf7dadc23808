-- Monthly growth of the centres that sold in both years.
-- uses: dated_sales
WITH months AS (
    SELECT src, waerk, werks, date_trunc('month', sale_date)::DATE AS month_start, sum(coalesce(net, 0)) AS amount
    FROM dated_sales WHERE waerk IS NOT NULL AND werks IS NOT NULL GROUP BY ALL
)
SELECT m.src, m.waerk, m.month_start, count(*) AS centres, sum(m.amount)::DECIMAL(28, 2) AS net,
    count(b.werks) AS comparable_centres, sum(if(b.werks IS NULL, 0, m.amount))::DECIMAL(28, 2) AS comparable_net,
    sum(coalesce(b.amount, 0))::DECIMAL(28, 2) AS net_last_year,
    if(net_last_year > 0, comparable_net / net_last_year - 1, NULL) AS growth
FROM months m LEFT JOIN months b
    ON b.src = m.src AND b.waerk = m.waerk AND b.werks = m.werks AND b.month_start + INTERVAL 1 YEAR = m.month_start
GROUP BY m.src, m.waerk, m.month_start
