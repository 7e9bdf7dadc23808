-- The ten best-selling products of each centre and year.
-- uses: dated_sales
WITH sold AS (
    SELECT src, werks, sale_year, matnr, sum(qty)::DECIMAL(28, 3) AS units
    FROM dated_sales WHERE werks IS NOT NULL AND matnr <> '' GROUP BY ALL HAVING units > 0
)
SELECT src, werks, sale_year, (row_number() OVER (centre_year ORDER BY units DESC, matnr))::INT AS place, matnr,
    units AS qty, units / sum(units) OVER centre_year AS share
FROM sold WINDOW centre_year AS (PARTITION BY src, werks, sale_year) QUALIFY place <= 10
