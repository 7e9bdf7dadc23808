-- The cost and unit cost of EC lines after imputation.
-- uses: imputed_costs_ec
SELECT vbeln, posnr, costs[1]::DECIMAL(28, 7) AS cost, costs[2]::DECIMAL(28, 7) AS unit_cost FROM imputed_costs_ec
