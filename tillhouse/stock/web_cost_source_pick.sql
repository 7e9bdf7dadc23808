-- One web unit cost per product and day.
-- uses: dated_feeds
SELECT src, if(src = 'EC', 'EC', land1) AS land1, matnr, feed_date AS cost_date,
    (max(amount) FILTER (feed = 'WEB'))::DECIMAL(28, 2) AS operational_cost,
    if(count(*) FILTER (feed = 'WEB') > 0, 'SAP', 'HISTORICO') AS cost_source,
    if(cost_source = 'SAP', operational_cost, max(amount) FILTER (feed = 'WEB_HIST'))::DECIMAL(28, 2) AS reprocess_cost
FROM dated_feeds f
WHERE feed IN ('WEB', 'WEB_HIST') AND feed_date IS NOT NULL AND matnr IS NOT NULL
    AND (src = 'EC' OR src = 'PE' AND f.land1 IS NOT NULL AND NOT (feed = 'WEB_HIST' AND year(feed_date) < 2021))
GROUP BY 1, 2, 3, 4
