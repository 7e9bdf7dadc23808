-- Totals per billing document of Peru and Bolivia.
-- uses: sales_base_pe
SELECT vbeln, sale_date, land1, count(*) AS line_count, sum(qty)::DECIMAL(28, 3) AS qty,
    sum(COLUMNS(['net', 'gross', 'tax', 'cost', 'invoice_value']))::DECIMAL(28, 2),
    sum(invoice_value) / nullif(sum(if(qty <> 0, qty, 1)), 0) AS unit_value,
    sum(discount_ratio) AS summed_ratios,
    sum(gross - discounted) / nullif(sum(gross) FILTER (discounted IS NOT NULL), 0) AS overall_ratio
FROM sales_base_pe GROUP BY vbeln, sale_date, land1
