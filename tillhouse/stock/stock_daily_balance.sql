-- Closing stock per position and day.
-- uses: exact_movements
SELECT werks, lgort, matnr, posted_on, lead(posted_on) OVER by_day - 1 AS valid_to,
    sum(coalesce(qty, 0))::DECIMAL(28, 3) AS qty_change,
    (sum(sum(coalesce(qty, 0))) OVER by_day)::DECIMAL(28, 3) AS closing_qty,
    (sum(sum(coalesce(cost, 0))) OVER by_day)::DECIMAL(28, 2) AS closing_value
FROM exact_movements
WHERE posted_on IS NOT NULL AND werks IS NOT NULL AND matnr <> ''
GROUP BY werks, lgort, matnr, posted_on
WINDOW by_day AS (PARTITION BY werks, lgort, matnr ORDER BY posted_on)
