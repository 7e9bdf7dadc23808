-- The store that each billing line of Peru and Bolivia is reported under.
-- uses: sales_lines
WITH judged AS (
    SELECT *, vtweg = '50'
        OR land1 = 'PE' AND vtweg = '10' AND fkart = 'ZTNE' AND zuonr[:8] IN ('01-0FE02', '03-0BE02') AS web
    FROM sales_lines WHERE src = 'PE'
)
SELECT vbeln, posnr, if(web, if(land1 = 'PE', 'ETR1', 'ECB1'), werks) AS werks,
    if(web, 'PR01', nullif(lgort, '')) AS lgort
FROM judged
