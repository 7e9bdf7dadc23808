-- Days of cover at the pace of the last 90 days.
-- uses: dated_movements
WITH positions AS (
    SELECT src, werks, matnr, sum(direction * menge)::DECIMAL(28, 3) AS on_hand,
        sum(if(bwart IN ('601', '651') AND posted_on > '2023-01-30', -direction * menge, 0))::DECIMAL(28, 3) AS sold
    FROM dated_movements
    WHERE live AND posted_on <= DATE '2023-04-30' AND werks IS NOT NULL AND matnr <> '' AND menge > 0
    GROUP BY ALL
)
SELECT *, if(on_hand > 0 AND sold > 0, 90 * on_hand / sold, NULL) AS cover_days,
    CASE
        WHEN on_hand <= 0 THEN 'OUT_OF_STOCK'
        WHEN sold <= 0 THEN 'NOT_SELLING'
        WHEN 90 * on_hand BETWEEN 14 * sold AND 180 * sold THEN 'HEALTHY'
        WHEN on_hand < sold THEN 'LOW'
        ELSE 'EXCESS'
    END AS verdict
FROM positions WHERE on_hand > 0 OR sold > 0
