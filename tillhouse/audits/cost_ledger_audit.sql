-- The reported and the posted cost of each order line.
-- uses: ledger_real_cost, sales_lines, live_ledger
WITH billed AS (
    SELECT src, vgbel AS order_no, vgpos AS order_posnr, count(*) AS n, sum(real_cost) AS amount
    FROM ledger_real_cost JOIN sales_lines USING (src, vbeln, posnr) WHERE vtweg = '50' GROUP BY ALL
), posted AS (
    SELECT src, vbel2 AS order_no, posn2 AS order_posnr, count(*) AS n,
        coalesce(sum(if(shkzg = 'H', -dmbtr, dmbtr)), 0) AS amount
    FROM (SELECT DISTINCT * FROM live_ledger) WHERE hkont[1] = '5' GROUP BY ALL
)
SELECT src, order_no, order_posnr, coalesce(b.n, 0) AS billed_lines, b.amount::DECIMAL(28, 2) AS sales_cost,
    coalesce(p.n, 0) AS postings, p.amount::DECIMAL(28, 2) AS ledger_cost,
    (coalesce(b.amount, 0) - coalesce(p.amount, 0))::DECIMAL(28, 2) AS difference,
    CASE WHEN b.n IS NULL THEN 'NOT_BILLED' WHEN p.n IS NULL THEN 'NOT_POSTED'
        WHEN b.amount = p.amount THEN 'MATCHED' ELSE 'DIFFERENT' END AS outcome
FROM billed b FULL JOIN posted p USING (src, order_no, order_posnr)
WHERE order_no <> '' AND order_posnr <> ''
