-- Monthly sales per store concept.
-- uses: dated_sales, latest_centres
SELECT src, month_start, coalesce(concept, 'NO DEFINIDO') AS concept, waerk, count(DISTINCT vbeln) AS tickets,
    count(DISTINCT werks) AS centres, sum(coalesce(qty, 0))::DECIMAL(28, 3) AS qty,
    sum(coalesce(net, 0))::DECIMAL(28, 2) AS net, sum(coalesce(tax, 0))::DECIMAL(28, 2) AS tax,
    sum(coalesce(net, 0)) / tickets AS average_ticket
FROM dated_sales LEFT JOIN latest_centres USING (src, werks) GROUP BY 1, 2, 3, 4
