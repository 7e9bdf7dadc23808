-- The booking dates of each billing line.
-- uses: sales_lines, invoice_order_link
WITH judged AS (
    SELECT *, sale_date <> order_date
        AND if(src = 'EC', fkart IN ('ZTNE', 'ZTNC'), fkart IN ('ZTNE', 'ZTNS', 'ZANB', 'ZNCE')) AS twice
    FROM invoice_order_link JOIN sales_lines USING (src, vbeln, posnr)
)
SELECT src, vbeln, posnr, if(twice, 0, NULL) AS return_flag, coalesce(order_date, sale_date) AS booked_on FROM judged
UNION ALL
SELECT src, vbeln, posnr, 1, sale_date FROM judged WHERE twice
