-- Units sold and returned per product.
-- uses: headed_lines, live_headers
SELECT l.src, matnr,
    coalesce(sum(abs(fkimg)) FILTER (l.vbtyp = 'M'), 0)::DECIMAL(28, 3) AS sold,
    coalesce(sum(abs(fkimg)) FILTER (l.vbtyp = 'O'), 0)::DECIMAL(28, 3) AS returned,
    returned / nullif(sold, 0) AS return_rate,
    avg(l.sale_date - i.sale_date) FILTER (l.vbtyp = 'O') AS mean_days
FROM headed_lines l LEFT JOIN live_headers i ON i.src = l.src AND i.vbeln = l.sfakn
WHERE matnr <> '' AND (l.vbtyp = 'M' OR l.vbtyp = 'O' AND i.vbtyp = 'M')
GROUP BY 1, 2
