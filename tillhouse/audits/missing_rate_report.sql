-- Days with sales but without a quote.
-- uses: signed_sales, rate_catalog_load
SELECT land1, sale_date, count(*) AS line_count, count(*) FILTER (waerk = 'USD') AS usd_lines,
    coalesce(sum(net) FILTER (waerk = 'USD'), 0)::DECIMAL(28, 2) AS usd_net,
    (SELECT max(valid_on) FROM rate_catalog_load r WHERE r.land1 = s.land1 AND valid_on < sale_date) AS last_quote_on
FROM signed_sales s
WHERE src = 'PE' AND sale_date IS NOT NULL
    AND NOT EXISTS (FROM rate_catalog_load r WHERE r.land1 = s.land1 AND valid_on = sale_date)
GROUP BY land1, sale_date
