-- The microsite of each billing line.
-- uses: sales_lines, invoice_order_link
SELECT src, vbeln, posnr, CASE
    WHEN if(order_no IS NULL, sale_date, order_date) <= if(src = 'EC', DATE '2022-04-20', DATE '2020-04-20') THEN 'M'
    WHEN p.microsite IS NOT NULL THEN p.microsite
    WHEN src = 'EC' AND order_no IS NOT NULL THEN 'M'
END AS microsite
FROM invoice_order_link JOIN sales_lines USING (src, vbeln, posnr) LEFT JOIN products p USING (src, matnr)
