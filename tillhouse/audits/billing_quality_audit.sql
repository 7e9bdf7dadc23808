-- Failing billing lines per source and check.
-- uses: live_lines, live_headers, live_orders, latest_sign_rules, latest_centres
WITH verdicts AS (
    SELECT l.src,
        (
            SELECT count(*) > 1 FROM billing_lines r
            WHERE r.src = l.src AND r.mandt = if(r.src = 'EC', '300', '400') AND r.vbeln = l.vbeln AND r.posnr = l.posnr
        ) AS repeated,
        h.vbeln IS NULL AS no_header,
        h.vbeln IS NOT NULL AND sale_date IS NULL AS bad_date,
        h.vbeln IS NOT NULL AND NOT EXISTS (FROM latest_sign_rules r WHERE r.src = l.src AND r.fkart = h.fkart)
            AS no_sign_rule,
        NOT EXISTS (FROM products p WHERE p.src = l.src AND p.matnr = l.matnr) AS unknown_product,
        NOT EXISTS (FROM latest_centres c WHERE c.src = l.src AND c.werks = l.werks) AS unknown_centre,
        vgbel IS NOT NULL
            AND NOT EXISTS (FROM live_orders o WHERE o.src = l.src AND o.vbeln = vgbel AND o.posnr = vgpos)
            AS dangling_order,
        vprs IS NULL AS no_cost,
        fkimg IS NULL OR netwr IS NULL AS null_measure
    FROM live_lines l LEFT JOIN live_headers h ON h.src = l.src AND h.vbeln = l.vbeln
)
SELECT src, check_name, count(*) AS checked, count(*) FILTER (fails) AS failed
FROM verdicts UNPIVOT (fails FOR check_name IN (COLUMNS(* EXCLUDE src))) GROUP BY ALL
