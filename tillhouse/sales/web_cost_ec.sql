-- EC lines valued at web cost.
-- uses: signed_sales, cost_cascade_ec, store_assignment_ec, latest_centres, web_cost_source_pick
WITH ruled AS (
    SELECT vbeln, posnr, qty, k.cost, k.unit_cost, w.reprocess_cost AS daily, CASE
        WHEN sale_date IS NULL OR year(sale_date) < 2021 THEN 'standard'
        WHEN qty = 0 OR p.grp = 'S' THEN 'free'
        WHEN c.vtweg = '50' THEN 'daily'
    END AS basis
    FROM signed_sales s
    JOIN cost_cascade_ec k USING (vbeln, posnr)
    JOIN store_assignment_ec a USING (vbeln, posnr)
    LEFT JOIN latest_centres c ON c.src = s.src AND c.werks = a.werks
    LEFT JOIN products p ON p.src = s.src AND p.matnr = s.matnr
    LEFT JOIN web_cost_source_pick w ON w.src = s.src AND w.matnr = s.matnr AND w.cost_date = s.sale_date
    WHERE s.src = 'EC'
)
SELECT vbeln, posnr,
    CASE basis WHEN 'free' THEN 0 WHEN 'daily' THEN (daily * qty)::DECIMAL(28, 7) ELSE cost END::DECIMAL(28, 7)
        AS web_cost,
    CASE
        WHEN basis = 'free' THEN 0
        WHEN basis = 'daily' AND qty IS NOT NULL THEN (daily * sign(qty))::DECIMAL(28, 7)
        ELSE unit_cost
    END::DECIMAL(28, 7) AS web_unit_cost
FROM ruled
