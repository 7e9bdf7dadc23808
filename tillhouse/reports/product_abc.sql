-- Products classed by their cumulative share of net sales.
-- uses: dated_sales
WITH sold AS (
    SELECT src, waerk, matnr, sum(net)::DECIMAL(28, 2) AS net
    FROM dated_sales WHERE waerk IS NOT NULL AND matnr <> '' GROUP BY ALL HAVING sum(net) > 0
)
SELECT *, row_number() OVER ranking AS place, sum(net) OVER ranking / sum(net) OVER market AS cumulative_share, CASE
    WHEN sum(net) OVER ranking - net < 0.80 * sum(net) OVER market THEN 'A'
    WHEN sum(net) OVER ranking - net < 0.95 * sum(net) OVER market THEN 'B'
    ELSE 'C'
END AS abc_class
FROM sold WINDOW market AS (PARTITION BY src, waerk), ranking AS (PARTITION BY src, waerk ORDER BY net DESC, matnr)
