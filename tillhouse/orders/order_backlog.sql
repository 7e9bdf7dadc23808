-- Order lines that aren't fully invoiced.
-- uses: live_orders, headed_lines
WITH progress AS (
    SELECT o.*, (
        SELECT coalesce(sum(abs(fkimg)), 0) FROM headed_lines l
        WHERE l.src = o.src AND l.vgbel = o.vbeln AND l.vgpos = o.posnr AND l.vbtyp = 'M'
    )::DECIMAL(28, 3) AS billed_qty, (kwmeng * 1000)::HUGEINT AS whole
    FROM live_orders o
    WHERE kwmeng > 0 AND coalesce(abgru, '') = '' AND zzestado IS DISTINCT FROM '05'
)
SELECT src, vbeln, posnr, waerk, billed_qty, (kwmeng - billed_qty)::DECIMAL(28, 3) AS open_qty,
    (sign(netwr) * ((abs(netwr * 200)::HUGEINT * (open_qty * 1000)::HUGEINT + whole) // (2 * whole))
        * 0.01)::DECIMAL(28, 2)
        AS open_net,
    (DATE '2023-04-30' - created_on)::INT AS age_days
FROM progress WHERE billed_qty < kwmeng
