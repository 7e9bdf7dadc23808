-- The latest milestones of each EC order line. It needs a function clear_text(cipher).
-- uses: live_orders, live_flow, live_partners
WITH links AS (
    SELECT f.*, if(f.erdat = '00000000', DATE '1900-01-01', linked_on) AS dated,
        erzet[1:2] || ':' || erzet[3:4] || ':' || erzet[5:6] AS clock, clear_text(c.name1) AS carrier
    FROM live_flow f LEFT JOIN live_partners c ON c.src = f.src AND c.kind = 'CARRIER' AND c.partner_no = f.tdlnr
    WHERE f.src = 'EC'
)
SELECT o.vbeln, o.posnr, max(x.dated) AS packed_on, max(x.clock) AS packed_time, max(s.dated) AS shipped_on,
    max(s.clock) AS shipped_time, max(r.dated) AS delivered_on, max(r.clock) AS delivered_time,
    max(s.carrier) AS carrier
FROM live_orders o
LEFT JOIN links j ON j.vbtyp_n = 'J' AND j.vbelv = o.vbeln AND j.matnr = o.matnr
LEFT JOIN links x ON x.vbtyp_n = 'X' AND x.vbelv = j.vbeln
LEFT JOIN links s ON s.vbtyp_n = '8' AND s.vbelv = j.vbeln
LEFT JOIN links r ON r.vbtyp_n = 'R' AND r.vbelv = o.vbeln AND r.matnr = o.matnr
WHERE o.src = 'EC'
GROUP BY ALL
