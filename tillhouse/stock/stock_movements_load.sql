-- The EC stock movement fact.
-- uses: exact_movements
SELECT * EXCLUDE (cost, qty, unit_cost, stock_value), COLUMNS(['cost', 'qty', 'unit_cost', 'stock_value'])::DOUBLE
FROM exact_movements
