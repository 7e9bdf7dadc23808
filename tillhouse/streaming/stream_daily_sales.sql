-- Signed EC sales per day and centre once every line has arrived.
-- uses: signed_sales
SELECT sale_date, werks, count(*) AS line_count, sum(coalesce(qty, 0))::DECIMAL(28, 3) AS qty,
    sum(coalesce(net, 0))::DECIMAL(28, 2) AS net, sum(coalesce(tax, 0))::DECIMAL(28, 2) AS tax
FROM signed_sales WHERE src = 'EC' AND sale_date IS NOT NULL GROUP BY ALL
