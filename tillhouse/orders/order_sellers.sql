-- The distinct sellers of every EC order.
-- uses: live_orders, live_partners
WITH mentions AS (SELECT vbeln, unnest(roles, recursive := true) FROM live_orders WHERE src = 'EC')
SELECT DISTINCT o.vbeln, hex(s.tax_id) AS seller_id
FROM (SELECT DISTINCT vbeln FROM live_orders WHERE src = 'EC') o
LEFT JOIN mentions m ON m.vbeln = o.vbeln AND m.parvw = 'VE'
LEFT JOIN live_partners s ON s.src = 'EC' AND s.kind = 'STAFF' AND s.partner_no = m.pernr
