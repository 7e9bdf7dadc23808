-- Stock on hand per position once every movement has arrived.
-- uses: dated_movements
SELECT src, werks, nullif(lgort, '') AS lgort, matnr, count(*) AS movements,
    sum(direction * coalesce(menge, 0))::DECIMAL(28, 3) AS qty,
    sum(direction * coalesce(dmbtr, 0))::DECIMAL(28, 2) AS stock_value, max(posted_on) AS last_posted_on
FROM dated_movements WHERE live AND werks IS NOT NULL AND matnr <> '' GROUP BY ALL
