-- The store that each EC billing line is reported under.
-- uses: sales_lines, live_lookups, latest_centres
WITH overridden AS (
    SELECT *, CASE
        WHEN werks = 'MWEC' THEN 'WC03'
        WHEN werks = 'WD03' OR fkart = 'ZFET' OR fkart = 'ZANF' AND vtweg = '50' THEN 'MWEC'
        WHEN fkart IN ('ZTNCE', 'ZTNE') AND vtweg = '50' THEN 'WC03'
    END AS override
    FROM sales_lines WHERE src = 'EC'
),
proposed AS (
    SELECT l.vbeln, l.posnr, c.werks, CASE
        WHEN override IS NOT NULL OR fkart IN ('ZTKF', 'ZATF', 'ZATN', 'ZTNC') AND local_type = 'A' THEN 'PR01'
        WHEN l.lgort = '' THEN 'ND'
        ELSE l.lgort
    END AS lgort
    FROM overridden l JOIN latest_centres c ON c.src = 'EC' AND c.werks = coalesce(override, l.werks)
    WHERE l.land1 = 'EC' AND c.land1 = 'EC'
),
listed AS (
    FROM proposed p WHERE EXISTS (
        FROM live_lookups
        WHERE kind = 'storage' AND src = 'EC' AND storage.werks = p.werks AND p.lgort IN (storage.lgort, 'ND')
    )
)
SELECT vbeln, posnr, listed.werks, listed.lgort FROM overridden LEFT JOIN listed USING (vbeln, posnr)
