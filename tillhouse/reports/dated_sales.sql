-- Signed sales lines with a valid date, and their month and year.
-- uses: signed_sales
SELECT *, date_trunc('month', sale_date)::DATE AS month_start, year(sale_date)::INT AS sale_year
FROM signed_sales WHERE sale_date IS NOT NULL
