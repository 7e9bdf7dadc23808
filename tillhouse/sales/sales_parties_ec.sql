-- The payer, customer and seller of each EC billing line.
-- uses: sales_lines, live_partners, order_sellers
WITH people AS (SELECT * FROM live_partners WHERE src = 'EC')
SELECT l.vbeln, l.posnr,
    CASE WHEN p.ktokd IS DISTINCT FROM 'ZCDT' THEN l.kunrg END AS payer,
    hex(CASE
        WHEN l.till_tax_id IN (SELECT tax_id FROM people WHERE kind = 'CUSTOMER') THEN l.till_tax_id
        WHEN payer IS NOT NULL THEN p.tax_id
    END) AS customer_id,
    coalesce(
        (SELECT min(o.seller_id) FROM order_sellers o WHERE o.vbeln = l.aubel),
        CASE WHEN l.till_seller IN (SELECT tax_id FROM people WHERE kind = 'STAFF') THEN hex(l.till_seller) END
    ) AS seller_id
FROM sales_lines l LEFT JOIN people p ON p.kind = 'CUSTOMER' AND p.partner_no = l.kunrg
WHERE l.src = 'EC'
