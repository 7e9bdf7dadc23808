-- Distinct live billing lines with the sums of their pricing conditions.
SELECT DISTINCT * EXCLUDE (conditions, note, mandt),
    list_sum([c.kwert FOR c IN conditions IF c.kschl = 'VPRS'])::DECIMAL(20, 2) AS vprs,
    list_sum([c.kwert_k FOR c IN conditions IF c.kschl = 'VPRS'])::DECIMAL(20, 2) AS vprs_k,
    list_sum([c.kwert FOR c IN conditions IF c.kschl IN ('ZED1', 'ZED2', 'ZADE', 'ZDCE', 'ZDGL')]) AS discounts
FROM billing_lines
WHERE (src, mandt) IN (('EC', '300'), ('PE', '400'))
