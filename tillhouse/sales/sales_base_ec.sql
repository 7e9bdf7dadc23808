-- Signed measures of EC billing lines. Rounded quotients are worked out in whole cents.
-- uses: sales_lines, latest_sign_rules
WITH ruled AS (
    SELECT *, sign(coalesce(qty_sign, 1)) AS qs, sign(coalesce(value_sign, 1)) AS vs, sign(coalesce(tax_sign, 1)) AS ts,
        nullif(abs(fkimg * 1000), 0)::HUGEINT AS units, nullif(abs(kzwi1 * 100), 0)::HUGEINT AS gross_cents,
        if(fkimg = 0, 0, (abs(vprs * 100)::HUGEINT * 2000 + units) // (2 * units)) AS unit_cents,
        sign(kzwi1) * ((abs(discounts * 100)::HUGEINT * 200 + gross_cents) // (2 * gross_cents)) AS percent
    FROM sales_lines LEFT JOIN latest_sign_rules USING (src, fkart) WHERE src = 'EC'
)
SELECT vbeln, posnr, sale_date,
    if(qs = 0, 0, qs * abs(fkimg))::DECIMAL(28, 3) AS qty,
    CASE WHEN fkart = 'ZTKF' THEN netwr WHEN vs = 0 THEN 0 ELSE vs * abs(netwr) END::DECIMAL(28, 2) AS net,
    if(ts = 0, 0, ts * abs(mwsbp))::DECIMAL(28, 2) AS tax,
    if(vs = 0, 0, vs * abs(vprs))::DECIMAL(28, 2) AS cost,
    if(vs = 0, 0, vs * unit_cents * 0.01)::DECIMAL(28, 2) AS unit_cost,
    netwr / if(fkimg = 0, 1, fkimg) AS unit_value,
    coalesce(percent * 0.01, 0)::DECIMAL(28, 2) AS discount_rate
FROM ruled
