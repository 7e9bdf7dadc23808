-- The real cost and margin of each billing line.
-- uses: signed_sales, live_ledger
WITH items AS (SELECT DISTINCT src, vbel2, posn2, matnr, werks, hkont, dmbtr FROM live_ledger WHERE hkont[1] = '5'),
booked AS (SELECT src, vbel2 AS vgbel, posn2 AS vgpos, matnr, werks, sum(dmbtr) AS amount FROM items GROUP BY ALL)
SELECT src, vbeln, posnr,
    coalesce(if(vtweg = '50', if(vbtyp = 'N', -amount, amount), cost), 0)::DECIMAL(28, 2) AS real_cost,
    (net - real_cost)::DECIMAL(28, 2) AS margin
FROM signed_sales LEFT JOIN booked USING (src, vgbel, vgpos, matnr, werks)
