-- The cost of the lines of Peru and Bolivia after imputation.
-- uses: signed_sales, store_assignment_pe, latest_centres
WITH facts AS (
    SELECT vbeln, posnr, qty, cost, p.grp1, c.vtweg,
        concat(a.werks || a.lgort || sale_date || waerk || kunag || p.matnr) <> '' AS eligible,
        (
            SELECT max(amount) FROM cost_feeds f JOIN latest_centres pc USING (src, werks)
            WHERE f.src = 'PE' AND feed = 'PRICE' AND f.werks IN ('ETR1', 'ETB1') AND amount <> 0
                AND f.matnr = s.matnr AND pc.land1 = s.land1
        ) AS price
    FROM signed_sales s
    JOIN store_assignment_pe a USING (vbeln, posnr)
    LEFT JOIN latest_centres c ON c.src = s.src AND c.werks = a.werks
    LEFT JOIN products p ON p.src = s.src AND p.matnr = s.matnr
    WHERE s.src = 'PE'
)
SELECT vbeln, posnr, CASE
    WHEN vtweg = '50' THEN 0
    WHEN eligible AND cost IN (0, -1) AND price IS NOT NULL THEN qty * price
    WHEN eligible AND cost = -1 AND (qty = 0 OR grp1 NOT IN ('R', 'C', 'A')) THEN 0
    ELSE cost
END::DECIMAL(28, 7) AS cost
FROM facts
