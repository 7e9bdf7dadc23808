-- The exchange rate catalog.
-- uses: exact_rates
SELECT * REPLACE (rate::DOUBLE AS rate) FROM exact_rates
