-- Monthly unit costs at the EC web centre, worked out in whole ten-millionths.
-- uses: stock_snapshots_conformed
WITH counts AS (
    SELECT matnr, last_day(stock_date) AS month_end, abs(quantity * 100)::HUGEINT AS divisor,
        sign(amount) * sign(quantity) * ((abs(amount * 100)::HUGEINT * 20000000 + divisor) // (2 * divisor)) AS parts
    FROM stock_snapshots_conformed
    WHERE werks = 'WC03' AND lgort = 'PR01' AND matnr IS NOT NULL AND stock_date IS NOT NULL AND quantity <> 0
)
SELECT matnr, month_end, (max(parts) * 0.0000001)::DECIMAL(28, 7) AS unit_cost FROM counts WHERE parts <> 0 GROUP BY ALL
