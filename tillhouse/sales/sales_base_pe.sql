-- Signed measures of the billing lines of Peru and Bolivia. The rule is stated once, for one measure per row.
-- uses: sales_lines, latest_sign_rules
WITH measures AS (
    FROM (FROM sales_lines LEFT JOIN latest_sign_rules USING (src, fkart) WHERE src = 'PE')
    UNPIVOT INCLUDE NULLS (raw FOR measure IN (fkimg, netwr, kzwi1, kzwi2, mwsbp, vprs))
),
signed AS (
    SELECT vbeln, posnr, sale_date, land1, measure,
        if(measure = 'fkimg', qty_sign, value_sign) AS s,
        if(measure = 'fkimg', trunc(raw), raw) AS x,
        if(measure = 'vprs' AND land1 = 'PE', vprs_k, x) AS probe,
        CASE
            WHEN s IS NULL THEN if(land1 = 'BO' OR measure IN ('netwr', 'vprs'), raw, NULL)
            WHEN s < 0 AND probe < 0 AND tipo IS DISTINCT FROM 'N' THEN x
            ELSE x * s
        END AS result
    FROM measures
)
SELECT vbeln, posnr, sale_date, land1,
    (max(result) FILTER (measure = 'fkimg'))::DECIMAL(28, 3) AS qty,
    (max(result) FILTER (measure = 'netwr'))::DECIMAL(28, 2) AS net,
    (max(result) FILTER (measure = 'kzwi1'))::DECIMAL(28, 2) AS gross,
    (max(result) FILTER (measure = 'kzwi2'))::DECIMAL(28, 2) AS discounted,
    (max(result) FILTER (measure = 'mwsbp'))::DECIMAL(28, 2) AS tax,
    (max(result) FILTER (measure = 'vprs'))::DECIMAL(28, 2) AS cost,
    (net + tax)::DECIMAL(28, 2) AS invoice_value,
    (gross - discounted) / nullif(gross, 0) AS discount_ratio
FROM signed GROUP BY vbeln, posnr, sale_date, land1
