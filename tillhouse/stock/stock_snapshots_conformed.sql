-- Current and historical EC stock counts in one shape.
-- uses: dated_feeds
SELECT feed, feed_date AS stock_date, werks, lgort, matnr, quantity::DECIMAL(28, 2) AS quantity,
    amount::DECIMAL(28, 2) AS amount
FROM dated_feeds WHERE src = 'EC' AND feed = 'STOCK'
UNION ALL
SELECT feed, feed_date, werks, lgort, p.matnr, quantity, amount
FROM dated_feeds f LEFT JOIN products p USING (src, legacy_id)
WHERE src = 'EC' AND feed = 'STOCK_HIST' AND year(feed_date) < 2021
