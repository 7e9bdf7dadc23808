-- The least-squares line of quantity on discount rate per brand.
-- uses: sales_lines, sales_base_ec
SELECT brand, count(*) AS line_count, avg(discount_rate) AS mean_discount,
    regr_intercept(qty, discount_rate) AS intercept, regr_slope(qty, discount_rate) AS slope
FROM sales_base_ec JOIN sales_lines USING (vbeln, posnr) JOIN products USING (src, matnr)
WHERE src = 'EC' AND vbtyp = 'M' AND vtweg = '10' AND qty > 0 AND brand IS NOT NULL
GROUP BY brand HAVING count(*) >= 30 AND count(DISTINCT discount_rate) > 1
