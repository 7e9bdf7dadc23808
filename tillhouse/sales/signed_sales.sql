-- Sales lines of both sources with their signed measures.
-- uses: sales_lines, sales_base_ec, sales_base_pe
FROM sales_lines JOIN (
    SELECT 'EC' AS src, vbeln, posnr, qty, net, tax, cost FROM sales_base_ec
    UNION ALL
    SELECT 'PE', vbeln, posnr, qty, net, tax, cost FROM sales_base_pe
) USING (src, vbeln, posnr)
