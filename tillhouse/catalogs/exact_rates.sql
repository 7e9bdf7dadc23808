-- Usable dollar quotes per country, with the rate as a decimal.
-- uses: live_lookups
WITH quotes AS (
    SELECT rate.*,
        CASE WHEN rate.gdatu SIMILAR TO '[0-9]{8}' THEN translate(rate.gdatu, '0123456789', '9876543210') END AS digits
    FROM live_lookups WHERE kind = 'rate' AND src = 'PE'
),
countries AS (SELECT country.* FROM live_lookups WHERE kind = 'country' AND src = 'PE')
SELECT c.land1, CASE WHEN digits >= '0001' THEN try_strptime(digits, '%Y%m%d')::DATE END AS valid_on,
    fcurr AS from_currency, tcurr AS to_currency, ukurs AS rate
FROM quotes q LEFT JOIN countries c ON c.waers = q.tcurr
WHERE kurst = 'M' AND fcurr = 'USD' AND tcurr IN ('BOB', 'PEN', 'CLP') AND ukurs > 0
