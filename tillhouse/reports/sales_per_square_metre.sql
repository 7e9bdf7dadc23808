-- Monthly net sales per centre against its floor area.
-- uses: dated_sales, floor_area_ec_load, floor_area_pe_load
WITH areas AS (
    SELECT src, werks, date_trunc('month', area_date)::DATE AS month_start, max(metros) AS metros
    FROM (SELECT 'EC' AS src, * FROM floor_area_ec_load UNION ALL BY NAME SELECT 'PE' AS src, * FROM floor_area_pe_load)
    GROUP BY ALL
)
SELECT src, werks, month_start, waerk, sum(coalesce(net, 0))::DECIMAL(28, 2) AS net, metros,
    sum(coalesce(net, 0)) / if(metros > 0, metros, NULL) AS net_per_metre
FROM dated_sales LEFT JOIN areas USING (src, werks, month_start)
WHERE werks IS NOT NULL GROUP BY src, werks, month_start, waerk, metros
