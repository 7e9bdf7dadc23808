-- The dated stock counts of both sources.
-- uses: dated_feeds
SELECT feed_date AS stock_date, src, land1, werks, lgort, matnr, quantity::DECIMAL(28, 2) AS quantity,
    amount::DECIMAL(28, 2) AS amount
FROM dated_feeds
WHERE feed = 'STOCK' AND src IN ('EC', 'PE') AND feed_date BETWEEN DATE '2020-01-01' AND DATE '2023-04-30'
