-- The order of each billing line.
-- uses: sales_lines, live_orders
WITH linked AS (
    SELECT src, vbeln, posnr, CASE
        WHEN EXISTS (FROM live_orders o WHERE o.src = l.src AND o.vbeln = l.vgbel AND o.posnr = l.vgpos) THEN vgbel
        WHEN src = 'PE' THEN aubel
    END AS order_no
    FROM sales_lines l
)
SELECT l.*, o.order_date, o.zzestado AS order_status, o.bstnk AS web_code
FROM linked l LEFT JOIN live_orders o ON o.src = l.src AND o.vbeln = l.order_no AND o.posnr = l.posnr
