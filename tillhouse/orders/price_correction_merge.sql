-- EC order lines after unambiguous prices have been merged into those without a cost.
-- uses: live_orders
WITH prices AS (
    SELECT matnr, min(amount) AS amount FROM cost_feeds
    WHERE src = 'EC' AND feed = 'PRICE' AND werks = 'WC03' AND amount <> 0
    GROUP BY matnr HAVING count(DISTINCT amount) = 1
),
offered AS (
    SELECT o.*, CASE WHEN coalesce(wavwr, 0) = 0 THEN kwmeng::DECIMAL(20, 3) * amount END AS new_cost
    FROM live_orders o LEFT JOIN prices USING (matnr) WHERE src = 'EC'
)
SELECT vbeln, posnr, matnr, coalesce(new_cost, wavwr)::DECIMAL(28, 7) AS cost, new_cost IS NOT NULL AS updated
FROM offered
