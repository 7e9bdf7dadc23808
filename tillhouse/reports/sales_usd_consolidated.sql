-- Monthly sales per country in dollars, each line rounded in whole cents.
-- uses: dated_sales, exact_rates
WITH quotes AS (
    SELECT to_currency, valid_on, max(rate) AS rate FROM exact_rates WHERE valid_on IS NOT NULL GROUP BY ALL
),
converted AS (
    SELECT s.*, (if(waerk = 'USD', 1, rate)::DECIMAL(20, 5) * 100000)::HUGEINT AS divisor,
        sign(net) * ((abs(net * 100)::HUGEINT * 200000 + divisor) // (2 * divisor)) AS cents
    FROM dated_sales s ASOF LEFT JOIN quotes q ON q.to_currency = s.waerk AND q.valid_on <= s.sale_date
    WHERE net IS NOT NULL
)
SELECT src, land1, month_start, count(*) AS line_count, count(*) - count(divisor) AS unconverted,
    (coalesce(sum(cents), 0) * 0.01)::DECIMAL(28, 2) AS net_usd
FROM converted GROUP BY ALL
