-- Pairs of products that share at least three invoices, by brute force.
-- uses: headed_lines
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY src, matnr) AS baskets,
        count(DISTINCT vbeln) OVER (PARTITION BY src) AS invoices
    FROM (SELECT DISTINCT src, vbeln, matnr FROM headed_lines WHERE vbtyp = 'M' AND matnr <> '')
)
SELECT src, a.matnr AS matnr_a, b.matnr AS matnr_b, count(*) AS together,
    a.baskets AS baskets_a, b.baskets AS baskets_b,
    together * a.invoices / (a.baskets * b.baskets) AS lift
FROM contents a JOIN contents b USING (src, vbeln)
WHERE a.matnr < b.matnr
GROUP BY src, a.matnr, b.matnr, a.baskets, b.baskets, a.invoices HAVING together >= 3
